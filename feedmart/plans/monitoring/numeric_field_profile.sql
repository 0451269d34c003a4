SELECT system_id, field_name, count(*) AS records, count(*) - count(x) AS null_values,
    count(DISTINCT x) AS distinct_values, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM (
    SELECT system_id,
        unnest(['temp_c', 'humidity_pct', 'pressure_hpa', 'wind_speed_ms', 'visibility_m']) AS field_name,
        unnest([temp_c, humidity_pct, pressure_hpa, wind_speed_ms, visibility_m]) AS x
    FROM weather
    UNION ALL
    SELECT system_id, unnest(['num_bikes_available', 'num_ebikes_available', 'num_docks_available']),
        unnest([num_bikes_available, num_ebikes_available, num_docks_available])
    FROM status
    UNION ALL
    SELECT system_id, 'capacity', capacity FROM information
)
GROUP BY ALL
