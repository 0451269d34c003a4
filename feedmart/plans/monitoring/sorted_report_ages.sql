-- The values whose percentiles approx_report_age_quantiles estimates.
SELECT system_id, list_sort(list((epoch_us(loaded_at) - epoch_us(last_reported_at)) / 1e6)) AS ages
FROM status WHERE loaded_at IS NOT NULL AND last_reported_at IS NOT NULL
GROUP BY ROLLUP (system_id)
