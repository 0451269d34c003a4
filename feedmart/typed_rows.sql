-- DuckDB: the typed rows that the jobs' statements build on.
-- Each *_numbers step keeps the text of a number and blanks anything else.
WITH
raw_rows AS (
    SELECT 'weather' AS feed, * FROM weather_raw
    UNION ALL SELECT 'station_status', * FROM station_status_raw
    UNION ALL SELECT 'station_information', * FROM station_information_raw
),
well_formed AS (
    SELECT response_id
    FROM (SELECT response_id, if(json_valid(body), body, NULL)::JSON AS document FROM feed_responses)
    WHERE list_bool_and([len(json_keys(node)) = list_unique(json_keys(node))
        FOR node IN list_append(json_extract(document, '$..*'), document)])
),
responses AS (
    SELECT *,
        CASE WHEN regexp_full_match(logical_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d:\d\d')
            THEN make_timestamp(epoch_us(try_cast(logical_date AS TIMESTAMPTZ))) END AS due_at,
        CASE WHEN trim(body, ' ' || chr(9) || chr(10) || chr(13)) <> '' THEN body END AS raw_json,
        CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 399 THEN 'fetch_failed'
            WHEN due_at IS NULL THEN 'bad_logical_date'
            WHEN raw_json IS NOT NULL AND response_id NOT IN (FROM well_formed) THEN 'malformed_json'
        END AS reason
    FROM feed_responses
),
-- The history, which has no response_id, and the loadable responses.
documents AS NOT MATERIALIZED (
    SELECT feed, system_id, logical_date, loaded_at, raw_json, NULL::BIGINT AS response_id,
        false AS is_response,
        row_number() OVER (PARTITION BY feed, system_id
            ORDER BY loaded_at DESC NULLS FIRST, raw_json DESC NULLS FIRST, logical_date DESC) AS recency
    FROM raw_rows
    UNION ALL
    SELECT feed, system_id, due_at, fetched_at, raw_json, response_id, true, NULL
    FROM responses WHERE reason IS NULL
),
entry_texts AS NOT MATERIALIZED (
    SELECT * EXCLUDE (entry),
        entry ->> 'station_id' AS station_id, entry ->> 'name' AS station_name,
        entry ->> 'short_name' AS short_name, entry ->> 'region_id' AS region_id,
        entry ->> 'lat' AS t_lat, entry ->> 'lon' AS t_lon, entry ->> 'capacity' AS t_capacity,
        entry ->> 'num_bikes_available' AS t_bikes, entry ->> 'num_ebikes_available' AS t_ebikes,
        entry ->> 'num_docks_available' AS t_docks, entry ->> 'is_renting' AS t_renting,
        entry ->> 'is_returning' AS t_returning, entry ->> 'last_reported' AS t_reported
    FROM (
        SELECT * EXCLUDE (list), unnest(list) AS entry, unnest(range(len(list)))::INT AS entry_position
        FROM (
            SELECT * EXCLUDE (raw_json), raw_json ->> 'last_updated' AS t_updated,
                json_extract(raw_json, '$.data.stations[*]') AS list
            FROM documents
        )
    )
),
entry_numbers AS NOT MATERIALIZED (
    SELECT *,
        CASE COLUMNS('^t_(.*)') WHEN 'true' THEN '1' WHEN 'false' THEN '0'
            ELSE regexp_extract(COLUMNS('^t_(.*)'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') END AS 'n_\1'
    FROM entry_texts
),
entries AS NOT MATERIALIZED (
    SELECT *,
        try(make_timestamp(n_updated::DECIMAL(38, 0)::BIGINT * 1000000)) AS feed_last_updated_at,
        try(n_lat::DOUBLE) AS latitude,
        try(n_lon::DOUBLE) AS longitude,
        try(n_capacity::DECIMAL(38, 0)::BIGINT) AS capacity,
        try(n_bikes::DECIMAL(38, 0)::BIGINT) AS num_bikes_available,
        try(n_ebikes::DECIMAL(38, 0)::BIGINT) AS num_ebikes_available,
        try(n_docks::DECIMAL(38, 0)::BIGINT) AS num_docks_available,
        try(n_renting::DECIMAL(38, 0)::BIGINT) = 1 AS is_renting,
        try(n_returning::DECIMAL(38, 0)::BIGINT) = 1 AS is_returning,
        try(make_timestamp(n_reported::DECIMAL(38, 0)::BIGINT * 1000000)) AS last_reported_at
    FROM entry_numbers
),
weather_texts AS NOT MATERIALIZED (
    SELECT *, raw_json ->> '$.name' AS city_name, raw_json ->> '$.weather[0].main' AS weather_main,
        raw_json ->> '$.weather[0].description' AS weather_description, raw_json ->> '$.dt' AS t_dt,
        raw_json ->> '$.main.temp' AS t_temp, raw_json ->> '$.main.feels_like' AS t_feels,
        raw_json ->> '$.main.temp_min' AS t_min, raw_json ->> '$.main.temp_max' AS t_max,
        raw_json ->> '$.main.humidity' AS t_humidity, raw_json ->> '$.main.pressure' AS t_pressure,
        raw_json ->> '$.wind.speed' AS t_speed, raw_json ->> '$.wind.deg' AS t_deg,
        raw_json ->> '$.clouds.all' AS t_clouds, raw_json ->> '$.visibility' AS t_visibility,
        raw_json ->> '$.timezone' AS t_offset
    FROM documents WHERE feed = 'weather'
),
weather_numbers AS NOT MATERIALIZED (
    SELECT *,
        CASE COLUMNS('^t_(.*)') WHEN 'true' THEN '1' WHEN 'false' THEN '0'
            ELSE regexp_extract(COLUMNS('^t_(.*)'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') END AS 'n_\1'
    FROM weather_texts
),
weather_documents AS NOT MATERIALIZED (
    SELECT *,
        try(make_timestamp(n_dt::DECIMAL(38, 0)::BIGINT * 1000000)) AS observed_at,
        try(n_temp::DOUBLE) AS temp_c,
        try(n_feels::DOUBLE) AS feels_like_c,
        try(n_min::DOUBLE) AS temp_min_c,
        try(n_max::DOUBLE) AS temp_max_c,
        try(n_humidity::DECIMAL(38, 0)::BIGINT) AS humidity_pct,
        try(n_pressure::DECIMAL(38, 0)::BIGINT) AS pressure_hpa,
        try(n_speed::DOUBLE) AS wind_speed_ms,
        try(n_deg::DECIMAL(38, 0)::BIGINT) AS wind_deg,
        try(n_clouds::DECIMAL(38, 0)::BIGINT) AS cloudiness_pct,
        try(n_visibility::DECIMAL(38, 0)::BIGINT) AS visibility_m,
        try(n_offset::DECIMAL(38, 0)::BIGINT) AS utc_offset_s
    FROM weather_numbers
),
weather AS (FROM weather_documents WHERE NOT is_response),
status AS (FROM entries WHERE feed = 'station_status' AND NOT is_response),
information AS (FROM entries WHERE feed = 'station_information' AND NOT is_response),
newest_information AS (FROM information WHERE recency = 1),
listed AS (
    FROM newest_information WHERE station_id IS NOT NULL
    QUALIFY entry_position = max(entry_position) OVER (PARTITION BY system_id, station_id)
),
latest_status AS (
    FROM status
    QUALIFY 1 = row_number() OVER (PARTITION BY system_id, station_id ORDER BY (loaded_at, last_reported_at,
        num_bikes_available, num_ebikes_available, num_docks_available, is_renting, is_returning) DESC)
),
-- Rounding to nine decimals first takes the binary noise off values that lie exactly halfway.
availability AS (
    SELECT i.entry_position, system_id, station_id, i.station_name, i.latitude, i.longitude, i.capacity,
        s.num_bikes_available, s.num_ebikes_available, s.num_docks_available, s.is_renting,
        s.last_reported_at,
        round((100 * s.num_bikes_available / nullif(i.capacity, 0))::DECIMAL(38, 9), 1)::DOUBLE
            AS pct_bikes_available
    FROM newest_information AS i LEFT JOIN latest_status AS s USING (system_id, station_id)
),
weather_daily AS (
    SELECT system_id, observed_at::DATE AS weather_date, count(*) AS observation_count,
        round(avg(temp_c)::DECIMAL(38, 9), 1)::DOUBLE AS avg_temp_c,
        min(temp_min_c) AS min_temp_c, max(temp_max_c) AS max_temp_c,
        round(avg(humidity_pct)::DECIMAL(38, 9))::BIGINT AS avg_humidity_pct,
        round(avg(wind_speed_ms)::DECIMAL(38, 9), 1)::DOUBLE AS avg_wind_speed_ms,
        round(avg(pressure_hpa)::DECIMAL(38, 9))::BIGINT AS avg_pressure_hpa,
        max(loaded_at) AS last_loaded_at
    FROM weather GROUP BY ALL
),
verdicts AS (
    SELECT system_id,
        coalesce(w.n, 0) AS weather_rows, coalesce(w.days, 0) AS weather_days,
        coalesce(s.n, 0) AS status_rows, coalesce(i.n, 0) AS station_rows,
        coalesce(w.ok, true) AS weather_ok, coalesce(s.ok, true) AS status_ok,
        coalesce(i.ok, true) AS information_ok
    FROM (SELECT DISTINCT system_id FROM raw_rows)
    LEFT JOIN (
        SELECT system_id, count(*) AS n, count(DISTINCT observed_at::DATE) AS days,
            n = least(count(observed_at), count(loaded_at)) AS ok
        FROM weather GROUP BY system_id
    ) AS w USING (system_id)
    LEFT JOIN (
        SELECT system_id, count(*) AS n, n = count(station_id) AS ok FROM status GROUP BY system_id
    ) AS s USING (system_id)
    LEFT JOIN (
        SELECT system_id, count(*) AS n, n = least(count(DISTINCT station_id), count(station_name)) AS ok
        FROM newest_information GROUP BY system_id
    ) AS i USING (system_id)
),
marks AS (
    SELECT system_id, max(started_at) FILTER (run_state = 'success') AS mark FROM transform_runs GROUP BY ALL
),
fresh_rows AS (
    FROM raw_rows LEFT JOIN marks USING (system_id) WHERE loaded_at > coalesce(mark, '-infinity')
),
known_status AS (FROM status WHERE station_id IS NOT NULL AND loaded_at IS NOT NULL),
readings AS (
    SELECT system_id, station_id, loaded_at, max(num_bikes_available) AS bikes
    FROM known_status WHERE num_bikes_available IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT *, lag(loaded_at) OVER station AS previous_at, bikes - lag(bikes) OVER station AS change
    FROM readings
    WINDOW station AS (PARTITION BY system_id, station_id ORDER BY loaded_at)
    QUALIFY loaded_at <= previous_at + INTERVAL 30 MINUTE
),
observations AS (
    SELECT system_id, observed_at, max(temp_c) AS temp_c
    FROM weather WHERE observed_at IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL
),
snapshots AS (
    SELECT system_id, loaded_at, min(recency) AS recency,
        row_number() OVER (PARTITION BY system_id ORDER BY loaded_at) AS snapshot_number
    FROM documents WHERE feed = 'station_information' AND NOT is_response AND loaded_at IS NOT NULL
    GROUP BY system_id, loaded_at
),
snapshot_stations AS (
    FROM information JOIN snapshots USING (system_id, loaded_at, recency) WHERE station_id IS NOT NULL
    QUALIFY entry_position = max(entry_position) OVER (PARTITION BY system_id, station_id, loaded_at)
),
located AS (
    SELECT system_id, station_id, l.latitude, l.longitude, l.capacity, s.num_bikes_available AS bikes
    FROM listed AS l LEFT JOIN latest_status AS s USING (system_id, station_id)
    WHERE abs(l.latitude) <= 90 AND abs(l.longitude) <= 180
),
distances AS (
    SELECT system_id, a.station_id, b.station_id AS other_id, a.bikes, b.bikes AS other_bikes,
        2 * 6371000 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS metres
    FROM located AS a JOIN located AS b USING (system_id)
    WHERE a.station_id <> b.station_id AND abs(a.latitude - b.latitude) < 0.02
)
