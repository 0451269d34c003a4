WITH capacities AS (
    SELECT system_id, station_id, loaded_at, max(capacity) AS known_capacity
    FROM information WHERE loaded_at IS NOT NULL AND capacity IS NOT NULL GROUP BY ALL
)
SELECT system_id, station_id, count(*) AS entries, count(*) FILTER (known_capacity IS NULL) AS no_capacity,
    count(*) FILTER (num_bikes_available + num_docks_available > known_capacity) AS over_capacity,
    count(*) FILTER (num_bikes_available < 0 OR num_ebikes_available < 0 OR num_docks_available < 0)
        AS negative_counts,
    count(*) FILTER (num_ebikes_available > num_bikes_available) AS ebikes_over_bikes
FROM known_status ASOF LEFT JOIN capacities USING (system_id, station_id, loaded_at)
GROUP BY ALL
