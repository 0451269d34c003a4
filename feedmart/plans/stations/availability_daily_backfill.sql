WITH closing AS (
    SELECT system_id, loaded_at::DATE AS as_of_date, max(snapshot_number) AS snapshot_number
    FROM snapshots GROUP BY ALL
), stations AS (
    FROM snapshot_stations JOIN closing USING (system_id, snapshot_number)
)
SELECT l.system_id, as_of_date, l.station_id, l.capacity, s.loaded_at AS status_loaded_at,
    s.num_bikes_available,
    round((100 * s.num_bikes_available / nullif(l.capacity, 0))::DECIMAL(38, 9), 1)::DOUBLE
        AS pct_bikes_available
FROM stations AS l
LEFT JOIN status AS s
    ON l.system_id = s.system_id AND l.station_id = s.station_id AND s.loaded_at::DATE <= as_of_date
QUALIFY 1 = row_number() OVER (PARTITION BY l.system_id, as_of_date, l.station_id
    ORDER BY (s.loaded_at, s.last_reported_at, s.num_bikes_available) DESC)
