SELECT cell_size, floor(round(latitude * 1e6) / cell_size)::INT AS cell_y,
    floor(round(longitude * 1e6) / cell_size)::INT AS cell_x, count(*) AS stations,
    coalesce(sum(capacity), 0)::BIGINT AS capacity, coalesce(sum(bikes), 0)::BIGINT AS bikes,
    count(*) FILTER (bikes <= 0) AS empty_stations
FROM (SELECT *, unnest([1000000, 100000, 10000]) AS cell_size FROM located)
GROUP BY ALL
