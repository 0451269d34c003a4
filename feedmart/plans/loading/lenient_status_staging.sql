SELECT response_id, entry_position, system_id, station_id, num_bikes_available, num_ebikes_available,
    num_docks_available, is_renting, is_returning, last_reported_at,
    concat_ws(',',
        if(t_renting IS NOT NULL AND is_renting IS NULL, 'is_renting', NULL),
        if(t_returning IS NOT NULL AND is_returning IS NULL, 'is_returning', NULL),
        if(t_reported IS NOT NULL AND last_reported_at IS NULL, 'last_reported_at', NULL),
        if(t_bikes IS NOT NULL AND num_bikes_available IS NULL, 'num_bikes_available', NULL),
        if(t_docks IS NOT NULL AND num_docks_available IS NULL, 'num_docks_available', NULL),
        if(t_ebikes IS NOT NULL AND num_ebikes_available IS NULL, 'num_ebikes_available', NULL)
    ) AS bad_fields
FROM entries
WHERE feed = 'station_status' AND is_response
