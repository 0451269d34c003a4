WITH RECURSIVE traits AS (
    SELECT DISTINCT system_id, station_id, short_name, latitude, longitude
    FROM information WHERE station_id IS NOT NULL
), links AS (
    SELECT system_id, a.station_id AS member, b.station_id AS linked
    FROM traits AS a JOIN traits AS b USING (system_id, short_name) WHERE short_name <> ''
    UNION
    SELECT system_id, a.station_id, b.station_id
    FROM traits AS a JOIN traits AS b USING (system_id, latitude, longitude)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
), chains AS (
    SELECT system_id, station_id, station_id AS member FROM traits
    UNION
    SELECT system_id, station_id, linked FROM chains JOIN links USING (system_id, member)
), first_seen AS (
    SELECT system_id, station_id AS member, min(loaded_at) AS seen_at FROM information GROUP BY ALL
)
SELECT system_id, station_id, min(seen_at) FILTER (member = station_id) AS first_seen_at,
    first(member ORDER BY seen_at NULLS LAST, member) AS canonical_id, count(*) AS chain_size
FROM chains JOIN first_seen USING (system_id, member)
GROUP BY system_id, station_id
