SELECT system_id, station_id, isodow(loaded_at)::INT AS day_of_week, hour(loaded_at)::INT AS hour_of_day,
    count(*) AS readings, avg(bikes) AS avg_bikes, median(bikes) AS median_bikes,
    avg((bikes <= 0)::INT) AS empty_share
FROM readings
GROUP BY ALL
