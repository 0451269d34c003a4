WITH hourly AS (
    SELECT system_id, station_id, date_trunc('hour', loaded_at) AS hour_start, max(bikes) AS level
    FROM readings GROUP BY ALL
)
SELECT d.system_id, d.station_id AS station_a, d.other_id AS station_b, count(*) AS shared_hours,
    if(count(DISTINCT a.level) > 1 AND count(DISTINCT b.level) > 1, round(corr(a.level, b.level), 6), NULL)
        AS correlation
FROM distances AS d
JOIN hourly AS a ON d.system_id = a.system_id AND d.station_id = a.station_id
JOIN hourly AS b ON d.system_id = b.system_id AND d.other_id = b.station_id AND a.hour_start = b.hour_start
WHERE metres <= 500 AND d.station_id < d.other_id
GROUP BY ALL
HAVING count(*) >= 6
