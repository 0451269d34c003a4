SELECT *, count(*) AS record_count
FROM (
    SELECT feed, system_id, station_id, loaded_at AS grain_time
    FROM entries WHERE feed <> 'weather' AND NOT is_response AND station_id IS NOT NULL
    UNION ALL SELECT feed, system_id, NULL, observed_at FROM weather
)
WHERE grain_time IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
