WITH on_time AS (
    SELECT system_id, observed_at::DATE AS weather_date, count(*) AS n,
        round(avg(temp_c)::DECIMAL(38, 9), 1)::DOUBLE AS temp, min(temp_min_c) AS low, max(temp_max_c) AS high,
        round(avg(humidity_pct)::DECIMAL(38, 9))::BIGINT AS humidity,
        round(avg(wind_speed_ms)::DECIMAL(38, 9), 1)::DOUBLE AS wind,
        round(avg(pressure_hpa)::DECIMAL(38, 9))::BIGINT AS pressure
    FROM weather WHERE loaded_at IS NULL OR loaded_at::DATE <= observed_at::DATE GROUP BY ALL
)
SELECT system_id, weather_date, coalesce(n, 0) AS on_time_count, observation_count - on_time_count AS late_count,
    last_loaded_at AS settled_at, (epoch_us(last_loaded_at) - epoch_us(weather_date + 1)) / 1e6 AS settle_seconds,
    avg_temp_c - temp AS avg_temp_c_change, min_temp_c - low AS min_temp_c_change,
    max_temp_c - high AS max_temp_c_change, avg_humidity_pct - humidity AS avg_humidity_pct_change,
    avg_wind_speed_ms - wind AS avg_wind_speed_ms_change, avg_pressure_hpa - pressure AS avg_pressure_hpa_change,
    (avg_temp_c, min_temp_c, max_temp_c, avg_humidity_pct, avg_wind_speed_ms, avg_pressure_hpa)
        IS DISTINCT FROM (temp, low, high, humidity, wind, pressure) AS values_changed
FROM weather_daily LEFT JOIN on_time USING (system_id, weather_date)
WHERE weather_date IS NOT NULL AND late_count > 0
