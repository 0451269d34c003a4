WITH held AS (
    SELECT *, least(loaded_at + INTERVAL 30 MINUTE,
        lead(loaded_at) OVER (PARTITION BY system_id, station_id ORDER BY loaded_at)) AS until
    FROM readings
), parts AS (
    SELECT *, (epoch_us(least(until, service_date + INTERVAL 1 DAY))
        - epoch_us(greatest(loaded_at, service_date))) / 1e6 AS seconds
    FROM (SELECT *, unnest([loaded_at::DATE, loaded_at::DATE + 1]) AS service_date FROM held)
)
SELECT system_id, station_id, service_date, sum(seconds) AS covered_seconds,
    sum(if(bikes <= 0, seconds, 0)) AS empty_seconds, 1 - empty_seconds / covered_seconds AS service_level,
    sum(bikes * seconds) / covered_seconds AS avg_bikes
FROM parts
WHERE seconds > 0
GROUP BY system_id, station_id, service_date
