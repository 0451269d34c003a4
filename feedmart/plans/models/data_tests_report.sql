WITH tests(model_name, column_name, test_name) AS (
    VALUES ('stg_weather', 'observed_at', 'not_null'), ('stg_weather', 'loaded_at', 'not_null'),
        ('stg_station_status', 'station_id', 'not_null'),
        ('stg_station_information', 'station_id', 'not_null'),
        ('stg_station_information', 'station_id', 'unique'),
        ('stg_station_information', 'station_name', 'not_null'),
        ('mart_weather_daily', 'weather_date', 'not_null'), ('mart_weather_daily', 'weather_date', 'unique'),
        ('mart_station_availability', 'station_id', 'not_null'),
        ('mart_station_availability', 'station_id', 'unique')
), cells(system_id, model_name, column_name, cell) AS (
    SELECT system_id, 'stg_weather', 'observed_at', observed_at::VARCHAR FROM weather
    UNION ALL SELECT system_id, 'stg_weather', 'loaded_at', loaded_at::VARCHAR FROM weather
    UNION ALL SELECT system_id, 'stg_station_status', 'station_id', station_id FROM status
    UNION ALL SELECT system_id, 'stg_station_information', 'station_id', station_id FROM newest_information
    UNION ALL SELECT system_id, 'stg_station_information', 'station_name', station_name FROM newest_information
    UNION ALL SELECT system_id, 'mart_weather_daily', 'weather_date', weather_date::VARCHAR FROM weather_daily
    UNION ALL SELECT system_id, 'mart_station_availability', 'station_id', station_id FROM availability
), counted AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
), expected AS (
    SELECT system_id, unnest((SELECT list(tests) FROM tests), recursive := true)
    FROM (SELECT DISTINCT system_id FROM raw_rows)
)
SELECT system_id, model_name, column_name, test_name,
    if(test_name = 'unique', count(cell) FILTER (n > 1), coalesce(sum(n) FILTER (cell IS NULL), 0))::BIGINT
        AS failures,
    failures = 0 AS passed
FROM expected LEFT JOIN counted USING (system_id, model_name, column_name)
GROUP BY system_id, model_name, column_name, test_name
