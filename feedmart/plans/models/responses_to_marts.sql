WITH newest AS (
    FROM documents WHERE feed = 'station_information'
    QUALIFY row_number() OVER (PARTITION BY system_id ORDER BY (loaded_at, raw_json) DESC) = 1
), stations AS (
    FROM entries AS e SEMI JOIN newest AS n ON e.feed = n.feed AND e.system_id = n.system_id
        AND e.recency IS NOT DISTINCT FROM n.recency AND e.response_id IS NOT DISTINCT FROM n.response_id
), latest AS (
    FROM entries WHERE feed = 'station_status'
    QUALIFY 1 = row_number() OVER (PARTITION BY system_id, station_id ORDER BY (loaded_at, last_reported_at,
        num_bikes_available, num_ebikes_available, num_docks_available, is_renting, is_returning) DESC)
), failing AS (
    SELECT system_id FROM latest WHERE station_id IS NULL
    UNION SELECT system_id FROM stations GROUP BY ALL
    HAVING count(*) > least(count(DISTINCT station_id), count(station_name))
)
SELECT system_id, station_id, i.station_name, i.latitude, i.longitude, i.capacity, s.num_bikes_available,
    s.num_ebikes_available, s.num_docks_available, s.is_renting, s.last_reported_at,
    round((100 * s.num_bikes_available / nullif(i.capacity, 0))::DECIMAL(38, 9), 1)::DOUBLE
        AS pct_bikes_available
FROM stations AS i LEFT JOIN latest AS s USING (system_id, station_id)
WHERE system_id NOT IN (FROM failing)
