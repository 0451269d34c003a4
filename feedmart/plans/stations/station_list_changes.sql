WITH compared AS (
    SELECT system_id, station_id, snapshot_number,
        CASE WHEN a.loaded_at IS NULL THEN 'added' WHEN b.loaded_at IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        concat_ws(',',
            if(a.capacity IS DISTINCT FROM b.capacity, 'capacity', NULL),
            if(a.latitude IS DISTINCT FROM b.latitude, 'latitude', NULL),
            if(a.longitude IS DISTINCT FROM b.longitude, 'longitude', NULL),
            if(a.region_id IS DISTINCT FROM b.region_id, 'region_id', NULL),
            if(a.short_name IS DISTINCT FROM b.short_name, 'short_name', NULL),
            if(a.station_name IS DISTINCT FROM b.station_name, 'station_name', NULL)
        ) AS differing
    FROM (SELECT * REPLACE (snapshot_number + 1 AS snapshot_number) FROM snapshot_stations) AS a
    FULL JOIN snapshot_stations AS b USING (system_id, station_id, snapshot_number)
)
SELECT system_id, station_id, loaded_at AS changed_at, change_type,
    if(change_type = 'changed', differing, NULL) AS changed_fields
FROM compared JOIN snapshots USING (system_id, snapshot_number)
WHERE change_type <> 'changed' OR differing <> ''
