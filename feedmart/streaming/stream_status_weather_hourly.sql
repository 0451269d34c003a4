SELECT system_id, hour_start, coalesce(s.n, 0) AS status_entries, coalesce(w.n, 0) AS weather_rows,
    avg_bikes, avg_temp_c, max_wind_speed_ms
FROM (
    SELECT system_id, date_trunc('hour', loaded_at) AS hour_start, count(*) AS n,
        avg(num_bikes_available) AS avg_bikes
    FROM known_status WHERE num_bikes_available IS NOT NULL GROUP BY ALL
) AS s
FULL JOIN (
    SELECT system_id, date_trunc('hour', observed_at) AS hour_start, count(*) AS n, avg(temp_c) AS avg_temp_c,
        max(wind_speed_ms) AS max_wind_speed_ms
    FROM weather WHERE observed_at IS NOT NULL GROUP BY ALL
) AS w USING (system_id, hour_start)
