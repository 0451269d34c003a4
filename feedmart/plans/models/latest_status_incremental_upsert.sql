SELECT system_id, station_id, loaded_at, num_bikes_available, num_ebikes_available, num_docks_available,
    is_renting, is_returning, last_reported_at,
    CASE WHEN in_base THEN 'kept'
        WHEN bool_or(in_base) OVER (PARTITION BY system_id, station_id) THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM (
    SELECT *, coalesce(logical_date < (SELECT max(logical_date)::DATE FROM station_status_raw), false) AS in_base
    FROM status WHERE station_id IS NOT NULL
)
QUALIFY 1 = row_number() OVER (PARTITION BY system_id, station_id ORDER BY (loaded_at, last_reported_at,
    num_bikes_available, num_ebikes_available, num_docks_available, is_renting, is_returning, in_base) DESC)
