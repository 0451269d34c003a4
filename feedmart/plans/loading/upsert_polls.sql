WITH stored AS (
    SELECT feed, system_id, logical_date, max(loaded_at) AS stored_at, true AS present
    FROM raw_rows WHERE logical_date IS NOT NULL GROUP BY ALL
), offered AS (
    SELECT feed, system_id, due_at AS logical_date, fetched_at, response_id
    FROM responses WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY feed, system_id, due_at ORDER BY (fetched_at, response_id) DESC) = 1
), decided AS (
    SELECT *,
        CASE WHEN present IS NULL THEN 'inserted'
            WHEN fetched_at > coalesce(stored_at, '-infinity') THEN 'updated' ELSE 'kept' END AS merge_action
    FROM stored FULL JOIN offered USING (feed, system_id, logical_date)
)
SELECT feed, system_id, logical_date, if(merge_action = 'kept', stored_at, fetched_at) AS loaded_at,
    if(merge_action = 'kept', NULL, response_id) AS response_id, merge_action
FROM decided
