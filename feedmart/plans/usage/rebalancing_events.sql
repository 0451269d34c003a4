WITH jumps AS (
    SELECT *, if(change > 0, 'delivery', 'removal') AS direction,
        previous_at IS DISTINCT FROM
            lag(loaded_at) OVER (PARTITION BY system_id, station_id, change > 0 ORDER BY loaded_at) AS opens
    FROM steps WHERE abs(change) >= 8
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY system_id, station_id ORDER BY loaded_at) AS event FROM jumps
)
SELECT system_id, station_id, min(previous_at) AS started_at, max(loaded_at) AS ended_at, direction,
    arg_min(bikes - change, loaded_at) AS bikes_before, arg_max(bikes, loaded_at) AS bikes_after,
    count(*) AS jumps
FROM numbered
GROUP BY system_id, station_id, direction, event
