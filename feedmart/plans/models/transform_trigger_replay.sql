WITH RECURSIVE firings(system_id, firing_number, previous_at, fired_at) AS (
    SELECT DISTINCT system_id, 0::BIGINT, NULL::TIMESTAMP, '-infinity'::TIMESTAMP FROM raw_rows
    UNION ALL
    SELECT system_id, firing_number + 1, fired_at, max(next_load)
    FROM (
        SELECT system_id, firing_number, fired_at, feed, min(loaded_at) AS next_load
        FROM firings JOIN raw_rows USING (system_id) WHERE loaded_at > fired_at GROUP BY ALL
    )
    GROUP BY system_id, firing_number, fired_at
    HAVING count(*) = 3
)
SELECT system_id, firing_number, fired_at, count(*) FILTER (feed = 'weather') AS weather_loads,
    count(*) FILTER (feed = 'station_status') AS status_loads,
    count(*) FILTER (feed = 'station_information') AS information_loads
FROM firings JOIN raw_rows USING (system_id)
WHERE loaded_at > previous_at AND loaded_at <= fired_at
GROUP BY ALL
