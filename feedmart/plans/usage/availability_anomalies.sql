SELECT *, median(abs(bikes - usual_bikes)) OVER part_of_day AS spread
FROM (
    SELECT *, median(bikes) OVER (PARTITION BY system_id, station_id, hour(loaded_at) // 3) AS usual_bikes
    FROM readings
)
WINDOW part_of_day AS (PARTITION BY system_id, station_id, hour(loaded_at) // 3)
QUALIFY count(*) OVER part_of_day >= 8 AND abs(bikes - usual_bikes) > 5 * greatest(spread, 1)
