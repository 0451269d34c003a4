-- The hours that forecast_bikes_next_hour scores. predict_empty_station scores those with had_bikes.
WITH hours AS (
    SELECT system_id, station_id, date_trunc('hour', loaded_at) AS hour_start,
        avg(num_bikes_available) AS mean, min(num_bikes_available) AS fewest
    FROM known_status WHERE num_bikes_available IS NOT NULL GROUP BY ALL
)
SELECT now.system_id, now.station_id, now.hour_start, earlier.mean AS previous_bikes, now.mean AS actual_bikes,
    earlier.fewest > 0 AS had_bikes, now.fewest <= 0 AS ran_empty
FROM hours AS now
JOIN hours AS earlier ON now.system_id = earlier.system_id AND now.station_id = earlier.station_id
    AND now.hour_start = earlier.hour_start + INTERVAL 1 HOUR
WHERE now.hour_start >= (
    SELECT date_trunc('hour', make_timestamp((epoch_us(min(loaded_at)) + 4 * epoch_us(max(loaded_at))) // 5))
    FROM station_status_raw
)
