WITH covered AS (
    SELECT DISTINCT feed, system_id,
        to_minutes(CASE feed WHEN 'weather' THEN 60 WHEN 'station_status' THEN 15 ELSE 1440 END) AS width,
        time_bucket(width, logical_date) AS slot
    FROM raw_rows WHERE logical_date IS NOT NULL
)
SELECT feed, system_id, slot + width AS gap_start,
    lead(slot) OVER (PARTITION BY feed, system_id ORDER BY slot) AS gap_end,
    (epoch(gap_end - gap_start) / epoch(width))::BIGINT AS missed_polls
FROM covered
QUALIFY gap_end > gap_start
