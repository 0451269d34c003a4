WITH named AS (
    SELECT system_id, observed_at::DATE AS weather_date,
        count(*) OVER (PARTITION BY system_id, observed_at::DATE) AS day_rows,
        lower(weather_main) AS first_name,
        [lower(name) FOR name IN json_extract_string(raw_json, '$.weather[*].main')] AS names
    FROM weather WHERE observed_at IS NOT NULL
)
SELECT system_id, weather_date, condition_name, count(*) AS observations,
    count(*) FILTER (condition_name = first_name) AS as_primary, count(*) / max(day_rows) AS share
FROM (SELECT *, unnest(list_distinct(names)) AS condition_name FROM named)
GROUP BY ALL
