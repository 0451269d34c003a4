-- What load_station_information_raw returns, apart from the time of the load.
SELECT response_id, system_id, logical_date, raw_json IS NOT NULL AS has_document,
    try(make_timestamp((raw_json ->> 'last_updated')::BIGINT * 1000000)) AS feed_last_updated_at,
    coalesce(json_array_length(raw_json, '$.data.stations'), 0)::BIGINT AS entry_count
FROM documents WHERE is_response AND feed = 'station_information'
