WITH hours AS (
    SELECT system_id,
        unnest(generate_series(date_trunc('hour', min(observed_at)), max(observed_at), INTERVAL 1 HOUR))
            AS hour_start
    FROM observations GROUP BY system_id
), framed AS (
    SELECT hours.*, a.temp_c AS temp_before, b.temp_c AS temp_after,
        epoch(hour_start - a.observed_at) AS elapsed, epoch(b.observed_at - a.observed_at) AS gap
    FROM hours
    ASOF JOIN observations AS a ON hours.system_id = a.system_id AND hour_start >= a.observed_at
    ASOF JOIN observations AS b ON hours.system_id = b.system_id AND hour_start <= b.observed_at
)
SELECT system_id, hour_start,
    CASE WHEN gap = 0 THEN temp_before
        WHEN gap <= 6 * 3600 THEN temp_before + (temp_after - temp_before) * (elapsed / gap) END AS temp_c,
    CASE WHEN gap = 0 THEN 'observed' WHEN gap <= 6 * 3600 THEN 'interpolated' ELSE 'missing' END AS origin
FROM framed
