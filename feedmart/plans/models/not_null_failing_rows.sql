SELECT 'stg_weather' AS model_name, 'observed_at' AS column_name, system_id, logical_date, loaded_at,
    NULL::INT AS entry_position
FROM weather WHERE observed_at IS NULL
UNION ALL SELECT 'stg_weather', 'loaded_at', system_id, logical_date, loaded_at, NULL
FROM weather WHERE loaded_at IS NULL
UNION ALL SELECT 'stg_station_status', 'station_id', system_id, logical_date, loaded_at, entry_position
FROM status WHERE station_id IS NULL
UNION ALL SELECT 'stg_station_information', 'station_id', system_id, logical_date, loaded_at, entry_position
FROM newest_information WHERE station_id IS NULL
UNION ALL SELECT 'stg_station_information', 'station_name', system_id, logical_date, loaded_at, entry_position
FROM newest_information WHERE station_name IS NULL
