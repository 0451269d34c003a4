SELECT system_id, station_id,
    (row_number() OVER (PARTITION BY system_id, station_id ORDER BY round(metres), other_id))::INT AS choice,
    other_id AS other_station_id, round(metres)::BIGINT AS distance_m, other_bikes
FROM distances
WHERE bikes <= 0 AND other_bikes > 0 AND round(metres) <= 1000
QUALIFY choice <= 3
