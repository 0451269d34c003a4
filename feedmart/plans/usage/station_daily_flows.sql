SELECT system_id, station_id, loaded_at::DATE AS flow_date, count(*) AS step_count,
    sum(greatest(-change, 0))::BIGINT AS departures, sum(greatest(change, 0))::BIGINT AS arrivals,
    sum(change)::BIGINT AS net_change
FROM steps
GROUP BY ALL
