SELECT system_id, station_id, loaded_at, num_bikes_available, num_ebikes_available, num_docks_available,
    is_renting, is_returning, last_reported_at
FROM latest_status
WHERE station_id IS NOT NULL
