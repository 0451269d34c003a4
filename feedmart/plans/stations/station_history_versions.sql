WITH islands AS (
    SELECT *, snapshot_number - row_number() OVER (
        PARTITION BY system_id, station_id, station_name, short_name, latitude, longitude, capacity, region_id
        ORDER BY loaded_at) AS island
    FROM snapshot_stations
), versions AS (
    SELECT system_id, station_id, station_name, short_name, latitude, longitude, capacity, region_id, island,
        min(loaded_at) AS valid_from, max(snapshot_number) + 1 AS snapshot_number
    FROM islands GROUP BY ALL
)
SELECT system_id, station_id,
    row_number() OVER (PARTITION BY system_id, station_id ORDER BY valid_from) AS version_number,
    valid_from, loaded_at AS valid_to, station_name, short_name, latitude, longitude, capacity, region_id
FROM versions LEFT JOIN snapshots USING (system_id, snapshot_number)
