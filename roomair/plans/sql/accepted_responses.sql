-- The history responses that may be loaded. recency is 1 for the newest of a workspace and hour.
SELECT response_id, workspace_id, batch_hour, fetched_at,
       row_number() OVER (PARTITION BY workspace_id, batch_hour ORDER BY fetched_at DESC, response_id DESC) AS recency
FROM history_responses JOIN {{history_response_check}} USING (response_id)
WHERE status = 'accepted'
