SELECT system_id, 'mart_weather_daily' AS model_name, 1 AS built_in_run, count(*) AS row_count,
    sum(observation_count)::BIGINT AS control_total
FROM weather_daily GROUP BY system_id
UNION ALL
SELECT system_id, 'mart_station_availability', 2, count(*), coalesce(sum(num_bikes_available), 0)::BIGINT
FROM availability GROUP BY system_id
