SELECT workspace_id, batch_hour, response_id, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM history_responses
WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY workspace_id, batch_hour ORDER BY fetched_at DESC, response_id DESC) = 1
