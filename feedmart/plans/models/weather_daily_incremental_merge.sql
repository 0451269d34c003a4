WITH sides AS (
    SELECT system_id, observed_at::DATE AS weather_date, count(*) AS n,
        count(*) FILTER (loaded_at::DATE = (SELECT max(loaded_at)::DATE FROM weather_raw)) AS merged
    FROM weather GROUP BY ALL
)
SELECT d.*, CASE merged WHEN 0 THEN 'kept' WHEN n THEN 'inserted' ELSE 'updated' END AS merge_action
FROM weather_daily AS d
JOIN sides AS s ON d.system_id = s.system_id AND d.weather_date IS NOT DISTINCT FROM s.weather_date
