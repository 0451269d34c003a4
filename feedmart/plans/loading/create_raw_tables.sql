SELECT feed, system_id, loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (NOT coalesce(json_valid(raw_json), false)) AS null_documents,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_rows
GROUP BY ALL
