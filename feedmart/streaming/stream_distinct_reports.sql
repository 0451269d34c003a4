SELECT DISTINCT system_id, station_id, last_reported_at, num_bikes_available, num_docks_available
FROM status
WHERE station_id IS NOT NULL AND last_reported_at IS NOT NULL
