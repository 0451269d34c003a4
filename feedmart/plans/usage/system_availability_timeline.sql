SELECT system_id, loaded_at, count(*) AS stations, count(*) FILTER (is_renting) AS renting_stations,
    count(*) FILTER (num_bikes_available <= 0) AS empty_stations,
    count(*) FILTER (num_docks_available <= 0) AS full_stations,
    sum(num_bikes_available)::BIGINT AS bikes, sum(num_ebikes_available)::BIGINT AS ebikes,
    sum(num_docks_available)::BIGINT AS docks, ebikes / nullif(bikes, 0) AS ebike_share
FROM (
    FROM known_status
    QUALIFY 1 = row_number() OVER (PARTITION BY system_id, station_id, loaded_at
        ORDER BY (last_reported_at, num_bikes_available, num_ebikes_available, num_docks_available,
            is_renting) DESC)
)
GROUP BY system_id, loaded_at
