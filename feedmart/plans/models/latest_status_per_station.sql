SELECT s.system_id, s.station_id, loaded_at, num_bikes_available, num_ebikes_available, num_docks_available,
    is_renting, is_returning, last_reported_at, entry_count
FROM latest_status AS s
JOIN (SELECT system_id, station_id, count(*) AS entry_count FROM status GROUP BY ALL) AS c
    ON s.system_id = c.system_id AND s.station_id IS NOT DISTINCT FROM c.station_id
