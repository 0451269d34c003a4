SELECT response_id, system_id, feed, try_number, fetched_at, reason, strlen(body) AS body_bytes
FROM responses
WHERE reason IS NOT NULL
