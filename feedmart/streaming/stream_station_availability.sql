SELECT * EXCLUDE (entry_position)
FROM availability
WHERE station_id IS NOT NULL
QUALIFY entry_position = max(entry_position) OVER (PARTITION BY system_id, station_id)
