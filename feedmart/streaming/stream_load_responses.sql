SELECT feed, system_id, count(*) - count(reason) AS loaded, count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND raw_json IS NULL) AS null_documents,
    max(due_at) FILTER (reason IS NULL) AS last_logical_date
FROM responses
GROUP BY ALL
