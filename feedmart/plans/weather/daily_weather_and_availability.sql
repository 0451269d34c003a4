SELECT system_id, report_date, coalesce(stations, 0) AS stations, avg_bikes, empty_share,
    coalesce(weather_rows, 0) AS weather_rows, avg_temp_c, wet_share
FROM (
    SELECT system_id, loaded_at::DATE AS report_date, count(DISTINCT station_id) AS stations,
        avg(bikes) AS avg_bikes, avg((bikes <= 0)::INT) AS empty_share
    FROM readings GROUP BY ALL
)
FULL JOIN (
    SELECT system_id, observed_at::DATE AS report_date, count(*) AS weather_rows, avg(temp_c) AS avg_temp_c,
        avg(if(lower(weather_main) IN ('rain', 'drizzle', 'thunderstorm', 'snow'), 1, 0)) AS wet_share
    FROM weather WHERE observed_at IS NOT NULL GROUP BY ALL
) USING (system_id, report_date)
