WITH ids AS (
    SELECT system_id, station_id,
        CASE WHEN s.n IS NULL THEN 'listed_only' WHEN l.n IS NULL THEN 'status_only' ELSE 'both' END AS presence,
        coalesce(l.n, 0) AS listed_entries, coalesce(s.n, 0) AS status_entries,
        translate(trim(station_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT system_id, station_id, count(*) AS n FROM newest_information GROUP BY ALL) AS l
    FULL JOIN (SELECT system_id, station_id, count(*) AS n FROM status GROUP BY ALL) AS s
        USING (system_id, station_id)
    WHERE station_id IS NOT NULL
)
SELECT a.* EXCLUDE (loose), min(b.station_id) AS likely_match
FROM ids AS a
LEFT JOIN ids AS b ON a.system_id = b.system_id AND a.loose = b.loose AND a.presence <> b.presence
    AND 'both' NOT IN (a.presence, b.presence)
GROUP BY ALL
