WITH hours AS (
    FROM (
        SELECT system_id, date_trunc('hour', loaded_at) AS hour_start, avg(greatest(-change, 0)) AS y
        FROM steps GROUP BY ALL
    )
    JOIN (
        SELECT system_id, date_trunc('hour', observed_at) AS hour_start, avg(temp_c) AS t,
            avg(wind_speed_ms) AS w
        FROM weather WHERE abs(temp_c) <= 60 AND wind_speed_ms IS NOT NULL GROUP BY ALL
    ) USING (system_id, hour_start)
), solved AS (
    SELECT system_id, count(*) AS n, n * var_pop(t) + 1 AS tt, n * var_pop(w) + 1 AS ww,
        n * covar_pop(t, w) AS tw, n * covar_pop(t, y) AS ty, n * covar_pop(w, y) AS wy,
        (wy - tw * ty / tt) / (ww - tw * tw / tt) AS b, (ty - tw * b) / tt AS a,
        avg(y) - a * avg(t) - b * avg(w) AS c
    FROM hours GROUP BY system_id
)
SELECT system_id, n AS hour_count, round(c, 9) AS intercept, round(a, 9) AS temp_slope,
    round(b, 9) AS wind_slope
FROM solved
WHERE n >= 6
