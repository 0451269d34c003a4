SELECT system_id, any_value(marks.mark) AS last_success_at,
    count(*) FILTER (feed = 'weather') AS new_weather,
    count(*) FILTER (feed = 'station_status') AS new_status,
    count(*) FILTER (feed = 'station_information') AS new_information,
    count(DISTINCT feed) = 3 AS gate_open
FROM (SELECT system_id FROM raw_rows UNION SELECT system_id FROM transform_runs)
LEFT JOIN marks USING (system_id)
LEFT JOIN fresh_rows USING (system_id)
GROUP BY system_id
