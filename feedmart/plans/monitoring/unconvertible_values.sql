WITH station_documents AS (
    SELECT *, raw_json ->> 'last_updated' AS t_updated,
        t_updated IN ('true', 'false') OR regexp_full_match(t_updated, '[+-]?\d{1,10}(\.\d*)?') AS readable
    FROM documents WHERE feed = 'station_status' OR feed = 'station_information' AND (is_response OR recency = 1)
), cells AS (
    SELECT feed, system_id, loaded_at, response_id, NULL::INT AS entry_position,
        unnest(['observed_at', 'temp_c', 'feels_like_c', 'temp_min_c', 'temp_max_c', 'humidity_pct', 'pressure_hpa',
            'wind_speed_ms', 'wind_deg', 'cloudiness_pct', 'visibility_m']) AS field_name,
        unnest([t_dt, t_temp, t_feels, t_min, t_max, t_humidity, t_pressure,
            t_speed, t_deg, t_clouds, t_visibility]) AS sent_value,
        unnest([epoch(observed_at), temp_c, feels_like_c, temp_min_c, temp_max_c, humidity_pct, pressure_hpa,
            wind_speed_ms, wind_deg, cloudiness_pct, visibility_m]) AS converted
    FROM weather_documents
    UNION ALL
    SELECT feed, system_id, loaded_at, response_id, entry_position,
        unnest(['num_bikes_available', 'num_ebikes_available', 'num_docks_available', 'is_renting', 'is_returning',
            'last_reported_at']),
        unnest([t_bikes, t_ebikes, t_docks, t_renting, t_returning, t_reported]),
        unnest([num_bikes_available, num_ebikes_available, num_docks_available, is_renting::INT, is_returning::INT,
            epoch(last_reported_at)])
    FROM entries WHERE feed = 'station_status'
    UNION ALL
    SELECT feed, system_id, loaded_at, response_id, entry_position, unnest(['latitude', 'longitude', 'capacity']),
        unnest([t_lat, t_lon, t_capacity]), unnest([latitude, longitude, capacity])
    FROM entries WHERE feed = 'station_information' AND (is_response OR recency = 1)
    UNION ALL
    SELECT feed, system_id, loaded_at, response_id, NULL, 'feed_last_updated_at', t_updated, if(readable, 1, NULL)
    FROM station_documents
)
-- Spark spells the number 1e30 as 1.0E30.
SELECT * EXCLUDE (converted) REPLACE (regexp_replace(sent_value, '^(-?\d)e\+?(\d+)$', '\1.0E\2') AS sent_value)
FROM cells WHERE sent_value IS NOT NULL AND converted IS NULL
