-- What load_weather_raw returns, apart from the time of the load.
SELECT response_id, system_id, logical_date, raw_json IS NOT NULL AS has_document, observed_at, city_name, temp_c
FROM weather_documents WHERE is_response
