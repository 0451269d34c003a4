-- The figures that approx_distinct_reports estimates.
SELECT system_id, loaded_at::DATE AS load_date, count(*) AS entries,
    count(DISTINCT (system_id, station_id)) AS stations,
    count(DISTINCT (system_id, station_id, last_reported_at)) AS reports
FROM known_status WHERE last_reported_at IS NOT NULL
GROUP BY ROLLUP (1, 2)
