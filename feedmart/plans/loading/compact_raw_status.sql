SELECT system_id, loaded_at::DATE AS load_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_kept,
    coalesce(sum(strlen(raw_json)) FILTER (kept), 0)::BIGINT AS bytes_kept
FROM (
    SELECT *, row_number() OVER (PARTITION BY system_id, logical_date, raw_json ORDER BY loaded_at) = 1 AS kept
    FROM station_status_raw
)
GROUP BY ALL
