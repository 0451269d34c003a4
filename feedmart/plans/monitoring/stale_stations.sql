WITH last_loads AS (
    SELECT system_id, station_id, loaded_at AS last_seen_at, max(last_reported_at) AS last_reported_at,
        max(loaded_at) OVER (PARTITION BY system_id) AS system_time
    FROM known_status
    GROUP BY system_id, station_id, loaded_at
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY system_id, station_id)
)
SELECT system_id, station_id,
    CASE WHEN system_time - last_seen_at > INTERVAL 60 MINUTE THEN 'dropped'
        WHEN last_reported_at IS NULL OR last_reported_at < '2000-01-01' THEN 'never_reported'
        WHEN last_reported_at + INTERVAL 60 MINUTE < last_seen_at THEN 'silent'
        WHEN last_reported_at - INTERVAL 5 MINUTE > last_seen_at THEN 'clock_ahead' END AS problem,
    last_seen_at, last_reported_at
FROM last_loads
WHERE problem IS NOT NULL
