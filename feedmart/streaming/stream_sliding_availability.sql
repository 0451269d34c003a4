SELECT system_id, time_bucket(INTERVAL 15 MINUTE, loaded_at) - to_minutes(earlier) AS window_start,
    count(*) AS entries, avg(num_bikes_available) AS avg_bikes,
    avg(if(num_bikes_available <= 0, 1, 0)) AS empty_share, avg(if(num_docks_available <= 0, 1, 0)) AS full_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM known_status WHERE num_bikes_available IS NOT NULL)
GROUP BY ALL
