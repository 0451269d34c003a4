SELECT *, lag(temp_c) OVER series AS previous_temp_c, lead(temp_c) OVER series AS next_temp_c
FROM observations
WINDOW series AS (PARTITION BY system_id ORDER BY observed_at)
QUALIFY lag(observed_at) OVER series >= observed_at - INTERVAL 3 HOUR
    AND lead(observed_at) OVER series <= observed_at + INTERVAL 3 HOUR
    AND (round(temp_c - greatest(previous_temp_c, next_temp_c), 6) > 10
        OR round(least(previous_temp_c, next_temp_c) - temp_c, 6) > 10)
