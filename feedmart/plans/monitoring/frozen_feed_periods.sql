SELECT system_id, feed_last_updated_at, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(DISTINCT loaded_at) AS loads,
    (epoch_us(last_loaded_at) - epoch_us(first_loaded_at)) // 1000000 AS frozen_seconds
FROM (
    SELECT system_id, loaded_at,
        try(make_timestamp((raw_json ->> 'last_updated')::DECIMAL(38, 0)::BIGINT * 1000000))
            AS feed_last_updated_at
    FROM station_status_raw
)
WHERE feed_last_updated_at IS NOT NULL
GROUP BY system_id, feed_last_updated_at
HAVING loads >= 3 AND frozen_seconds >= 1800
