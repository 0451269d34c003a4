WITH days AS (
    SELECT system_id, observed_at::DATE AS weather_date, avg(temp_c) AS day_avg_c, max(temp_c) AS day_high_c
    FROM weather WHERE observed_at IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL
)
SELECT d.*, count(*)::INT AS days_present, avg(w.day_avg_c) AS week_avg_c, max(w.day_high_c) AS week_high_c,
    max(d.day_high_c - w.day_high_c) FILTER (w.weather_date = d.weather_date - 1) AS high_change_c
FROM days AS d
JOIN days AS w ON d.system_id = w.system_id AND d.weather_date - w.weather_date BETWEEN 0 AND 6
GROUP BY ALL
