WITH newest AS (
    SELECT system_id FROM station_information_raw ORDER BY (loaded_at, raw_json, system_id) DESC LIMIT 1
)
SELECT entry_position, system_id, loaded_at, station_id, station_name, capacity
FROM newest_information JOIN newest USING (system_id)
