SELECT response_id, system_id, strlen(body) AS file_bytes, loaded,
    if(loaded, coalesce(json_array_length(body, '$.data.stations'), 0), NULL)::BIGINT AS entry_count,
    if(loaded, body ->> '$.data.stations[0].name', NULL) AS first_station_name
FROM (SELECT *, response_id IN (FROM well_formed) AS loaded FROM responses)
WHERE feed = 'station_information' AND http_status = 200 AND raw_json IS NOT NULL
