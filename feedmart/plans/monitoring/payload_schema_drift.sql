WITH objects AS (
    SELECT feed, system_id, loaded_at, '' AS prefix,
        unnest(json_extract(raw_json, '$.data.stations[*]')) AS object
    FROM raw_rows WHERE feed <> 'weather'
    UNION ALL
    SELECT 'weather', system_id, loaded_at, unnest(['', 'main.', 'wind.']),
        unnest(json_extract(raw_json, ['$', '$.main', '$.wind']))
    FROM weather_raw
)
SELECT feed, system_id, prefix || member.key AS field_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    count(*) AS occurrences, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (FROM objects WHERE json_type(object) = 'OBJECT'), json_each(object) AS member
GROUP BY ALL
