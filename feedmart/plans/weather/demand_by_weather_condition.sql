WITH conditions AS (
    SELECT system_id, date_trunc('hour', observed_at) AS hour_start,
        last(lower(weather_main) ORDER BY observed_at, lower(weather_main)) AS name
    FROM weather WHERE weather_main IS NOT NULL GROUP BY ALL
), falls AS (
    SELECT system_id, date_trunc('hour', loaded_at) AS hour_start, greatest(-change, 0) AS fall,
        avg(fall) OVER (PARTITION BY system_id) AS overall
    FROM steps
)
SELECT system_id, coalesce(name, 'unknown') AS condition_name, count(DISTINCT hour_start) AS hour_count,
    count(*) AS step_count, sum(fall)::BIGINT AS departures, avg(fall) AS departures_per_step,
    avg(fall) / nullif(max(overall), 0) AS relative_demand
FROM falls LEFT JOIN conditions USING (system_id, hour_start)
GROUP BY ALL
