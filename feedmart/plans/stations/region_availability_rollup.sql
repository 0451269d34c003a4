SELECT *, round((100 * bikes / nullif(capacity, 0))::DECIMAL(38, 9), 1)::DOUBLE AS pct_bikes_available
FROM (
    SELECT CASE grouping(system_id, l.region_id) WHEN 0 THEN 'region' WHEN 1 THEN 'system' ELSE 'all' END
            AS rollup_level,
        system_id, l.region_id, count(*) AS stations, coalesce(sum(l.capacity), 0)::BIGINT AS capacity,
        coalesce(sum(s.num_bikes_available), 0)::BIGINT AS bikes,
        coalesce(sum(s.num_docks_available), 0)::BIGINT AS docks
    FROM listed AS l LEFT JOIN latest_status AS s USING (system_id, station_id)
    GROUP BY ROLLUP (system_id, l.region_id)
)
