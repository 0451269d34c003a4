SELECT system_id, loaded_at::DATE AS load_date, count(station_id) AS staged,
    count(*) - count(station_id) AS rejected, count(DISTINCT station_id) AS stations,
    count(station_id) FILTER (is_renting) AS renting_entries,
    coalesce(sum(num_bikes_available) FILTER (station_id IS NOT NULL), 0)::BIGINT AS bikes_total
FROM status
GROUP BY ALL
