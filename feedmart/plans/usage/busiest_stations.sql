SELECT system_id,
    (row_number() OVER (PARTITION BY system_id ORDER BY turnover DESC, station_id))::INT AS station_rank,
    station_id, station_name, turnover, turnover / nullif(capacity, 0) AS turnover_per_dock
FROM (SELECT system_id, station_id, sum(abs(change))::BIGINT AS turnover FROM steps GROUP BY ALL)
JOIN listed USING (system_id, station_id)
QUALIFY station_rank <= 5
