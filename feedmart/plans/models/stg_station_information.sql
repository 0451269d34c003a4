SELECT system_id, feed_last_updated_at, loaded_at, station_id, station_name, short_name, latitude,
    longitude, capacity, region_id
FROM newest_information
