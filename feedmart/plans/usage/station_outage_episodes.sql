WITH states AS (
    SELECT system_id, station_id, loaded_at,
        CASE WHEN bool_or(NOT is_renting) THEN 'closed' WHEN bool_or(num_bikes_available <= 0) THEN 'empty'
            WHEN bool_or(num_docks_available <= 0) THEN 'full' ELSE 'ok' END AS state
    FROM known_status GROUP BY ALL
), linked AS (
    SELECT *, lead(loaded_at) OVER station AS next_at,
        (lag(state) OVER station = state AND lag(loaded_at) OVER station >= loaded_at - INTERVAL 30 MINUTE)
            IS NOT true AS opens
    FROM states WINDOW station AS (PARTITION BY system_id, station_id ORDER BY loaded_at)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY system_id, station_id ORDER BY loaded_at) AS episode FROM linked
)
SELECT system_id, station_id, min(loaded_at) AS started_at, state, max(loaded_at) AS last_seen_at,
    last(if(next_at <= loaded_at + INTERVAL 30 MINUTE, next_at, NULL) ORDER BY loaded_at) AS ended_at,
    count(*) AS loads
FROM numbered
WHERE state <> 'ok'
GROUP BY system_id, station_id, state, episode
