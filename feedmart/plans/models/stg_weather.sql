SELECT system_id, logical_date, loaded_at, observed_at, city_name, weather_main, weather_description,
    temp_c, feels_like_c, temp_min_c, temp_max_c, humidity_pct, pressure_hpa, wind_speed_ms, wind_deg,
    cloudiness_pct, visibility_m
FROM weather
