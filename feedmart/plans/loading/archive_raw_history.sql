WITH numbered AS (
    SELECT *, row_number() OVER () AS row_id, coalesce(loaded_at < (max(loaded_at) OVER ())::DATE, false) AS is_old
    FROM raw_rows WHERE feed <> 'weather'
), held AS (
    -- A station list stands for its whole system.
    SELECT * EXCLUDE (raw_json), unnest(if(feed = 'station_status',
        [entry ->> 'station_id' FOR entry IN json_extract(raw_json, '$.data.stations[*]')], [''])) AS station_id
    FROM numbered
), pins AS (
    SELECT row_id FROM held WHERE station_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY feed, system_id, station_id ORDER BY loaded_at DESC NULLS FIRST) = 1
)
SELECT feed, system_id, count(*) FILTER (NOT is_old) AS recent_rows, count(*) FILTER (is_old AND pinned) AS pinned_rows,
    count(*) FILTER (is_old AND NOT pinned) AS archived_rows,
    coalesce(sum(strlen(raw_json)) FILTER (is_old AND NOT pinned), 0)::BIGINT AS archived_bytes
FROM (SELECT *, row_id IN (FROM pins) AS pinned FROM numbered) GROUP BY feed, system_id
