-- The profiles that station_usage_clusters sorts into types.
WITH offsets AS (
    SELECT system_id, max(utc_offset_s) AS seconds_east FROM weather GROUP BY ALL
), counts AS (
    SELECT system_id, station_id, num_bikes_available AS bikes,
        hour(loaded_at + to_seconds(coalesce(seconds_east, 0))) // 4 AS block
    FROM known_status LEFT JOIN offsets USING (system_id)
)
SELECT system_id, station_id,
    coalesce(avg(bikes) FILTER (block = 0), avg(bikes)) / max(bikes) AS fill_00,
    coalesce(avg(bikes) FILTER (block = 1), avg(bikes)) / max(bikes) AS fill_04,
    coalesce(avg(bikes) FILTER (block = 2), avg(bikes)) / max(bikes) AS fill_08,
    coalesce(avg(bikes) FILTER (block = 3), avg(bikes)) / max(bikes) AS fill_12,
    coalesce(avg(bikes) FILTER (block = 4), avg(bikes)) / max(bikes) AS fill_16,
    coalesce(avg(bikes) FILTER (block = 5), avg(bikes)) / max(bikes) AS fill_20
FROM counts GROUP BY ALL HAVING max(bikes) > 0
