SELECT system_id,
    CASE WHEN due IS NOT true THEN 'waiting'
        WHEN weather_ok AND status_ok AND information_ok THEN 'success' ELSE 'failed' END AS outcome,
    if(due AND weather_ok, weather_days, NULL) AS weather_rows,
    if(due AND status_ok AND information_ok, station_rows, NULL) AS station_rows,
    if(outcome = 'success', newest, mark) AS next_mark
FROM verdicts
JOIN (SELECT system_id, max(loaded_at) AS newest FROM raw_rows GROUP BY ALL) USING (system_id)
LEFT JOIN (SELECT system_id, count(DISTINCT feed) = 3 AS due FROM fresh_rows GROUP BY ALL) USING (system_id)
LEFT JOIN marks USING (system_id)
