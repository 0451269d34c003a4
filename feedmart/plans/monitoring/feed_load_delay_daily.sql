SELECT feed, system_id, logical_date::DATE AS due_date, count(*) AS loads,
    count(*) FILTER (delay > 300) AS late_loads,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_s,
    max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(logical_date)) / 1e6 AS delay FROM raw_rows)
WHERE delay IS NOT NULL
GROUP BY ALL
