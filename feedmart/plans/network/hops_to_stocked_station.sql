WITH RECURSIVE reached(system_id, station_id, hops, source_station_id) USING KEY (system_id, station_id) AS (
    SELECT system_id, station_id, 0, station_id FROM located WHERE bikes >= 10
    UNION ALL
    SELECT d.system_id, d.other_id, min(r.hops) + 1, min(r.source_station_id)
    FROM reached AS r
    JOIN distances AS d ON r.system_id = d.system_id AND r.station_id = d.station_id AND metres <= 400
    ANTI JOIN recurring.reached AS known ON known.system_id = d.system_id AND known.station_id = d.other_id
    GROUP BY d.system_id, d.other_id
)
SELECT system_id, station_id, hops, source_station_id
FROM located LEFT JOIN reached USING (system_id, station_id)
