WITH chosen AS (
    FROM weather WHERE observed_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY system_id, observed_at
        ORDER BY loaded_at DESC, temp_c DESC, wind_speed_ms DESC, weather_main DESC)
)
SELECT r.*, observed_at, temp_c, wind_speed_ms, weather_main
FROM readings AS r
LEFT JOIN chosen AS w
    ON r.system_id = w.system_id AND observed_at BETWEEN r.loaded_at - INTERVAL 2 HOUR AND r.loaded_at
QUALIFY row_number() OVER (PARTITION BY r.system_id, station_id, r.loaded_at ORDER BY observed_at DESC) = 1
