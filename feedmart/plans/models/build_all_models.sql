SELECT system_id, model_name,
    CASE WHEN ok THEN 'passed' WHEN model_name LIKE 'mart%' THEN 'skipped' ELSE 'failed' END AS outcome,
    if(outcome = 'skipped', NULL, n) AS row_count
FROM (
    SELECT system_id, 'stg_weather' AS model_name, weather_ok AS ok, weather_rows AS n FROM verdicts
    UNION ALL SELECT system_id, 'stg_station_status', status_ok, status_rows FROM verdicts
    UNION ALL SELECT system_id, 'stg_station_information', information_ok, station_rows FROM verdicts
    UNION ALL SELECT system_id, 'mart_weather_daily', weather_ok, weather_days FROM verdicts
    UNION ALL SELECT system_id, 'mart_station_availability', status_ok AND information_ok, station_rows
    FROM verdicts
)
