WITH sightings AS (
    SELECT *, (lag(loaded_at) OVER (PARTITION BY system_id, station_id ORDER BY loaded_at)
        >= loaded_at - INTERVAL 20 MINUTE) IS NOT true AS opens
    FROM (
        SELECT DISTINCT system_id, station_id, loaded_at
        FROM known_status WHERE num_bikes_available <= 0 AND is_renting
    )
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY system_id, station_id ORDER BY loaded_at) AS spell
    FROM sightings
)
SELECT system_id, station_id, min(loaded_at) AS started_at, max(loaded_at) AS last_seen_at,
    count(*) AS sightings
FROM numbered
GROUP BY system_id, station_id, spell
HAVING last_seen_at >= started_at + INTERVAL 60 MINUTE
