SELECT system_id, feed, count(*) AS polls, sum(len(results))::BIGINT AS tries,
    count(*) FILTER (results[1] = 1) AS ok_at_once,
    count(*) FILTER (results[1] = 0 AND list_sum(results) > 0) AS recovered,
    count(*) FILTER (list_sum(results) = 0) AS lost,
    count(*) FILTER (list_sum(results) > 1) AS duplicated
FROM (
    SELECT system_id, feed, logical_date, list((reason IS NULL)::INT ORDER BY fetched_at, response_id) AS results
    FROM responses GROUP BY ALL
)
GROUP BY ALL
