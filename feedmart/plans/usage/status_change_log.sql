WITH states AS (
    SELECT system_id, station_id, loaded_at,
        max(struct_pack(num_bikes_available, num_ebikes_available, num_docks_available, is_renting,
            is_returning)) AS state
    FROM known_status GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY system_id, station_id ORDER BY loaded_at)
        - row_number() OVER (PARTITION BY system_id, station_id, state ORDER BY loaded_at) AS island
    FROM states
)
SELECT system_id, station_id, min(loaded_at) AS loaded_at, unnest(state), count(*) AS loads_covered
FROM islands
GROUP BY system_id, station_id, state, island
