WITH RECURSIVE links AS (
    SELECT system_id, station_id AS member, other_id FROM distances WHERE metres <= 400
), clusters AS (
    SELECT system_id, station_id, station_id AS member FROM located
    UNION
    SELECT system_id, station_id, other_id FROM clusters JOIN links USING (system_id, member)
)
SELECT system_id, station_id, min(member) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM links AS l WHERE l.system_id = c.system_id AND l.member = c.station_id) AS neighbours
FROM clusters AS c
GROUP BY system_id, station_id
