SELECT system_id, logical_date, loaded_at, feed_last_updated_at, station_id, num_bikes_available,
    num_ebikes_available, num_docks_available, is_renting, is_returning, last_reported_at
FROM status
