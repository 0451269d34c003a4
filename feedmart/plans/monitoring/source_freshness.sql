WITH feeds(feed, seconds_per_poll) AS (
    VALUES ('weather', 3600), ('station_status', 900), ('station_information', 86400)
), expected AS (
    SELECT system_id, unnest((SELECT list(feeds) FROM feeds), recursive := true)
    FROM (SELECT DISTINCT system_id FROM raw_rows)
), seen AS (
    SELECT system_id, feed, max(loaded_at) AS last_loaded_at, max(max(loaded_at)) OVER () AS clock
    FROM raw_rows GROUP BY system_id, feed
)
SELECT system_id, feed, last_loaded_at,
    (epoch_us(clock) - epoch_us(last_loaded_at)) // 1000000 // seconds_per_poll AS polls_behind,
    CASE WHEN polls_behind IS NULL THEN 'never_loaded' WHEN polls_behind < 2 THEN 'fresh'
        WHEN polls_behind < 6 THEN 'late' ELSE 'stopped' END AS freshness
FROM expected LEFT JOIN seen USING (system_id, feed)
