WITH attempts AS (
    SELECT *, status = 'accepted' AS ok,
           row_number() OVER (PARTITION BY workspace_id, batch_hour ORDER BY fetched_at, response_id) AS attempt
    FROM history_responses JOIN {{history_response_check}} USING (response_id)
)
SELECT workspace_id, batch_hour,
       CASE WHEN NOT bool_or(ok) THEN 'failed'
            WHEN min(attempt) FILTER (ok) = 1 THEN 'loaded'
            ELSE 'recovered' END AS state,
       coalesce(min(attempt) FILTER (ok), count(*)) AS attempts,
       arg_min(response_id, attempt) FILTER (ok) AS response_id,
       coalesce(arg_min(samples - outside_hour, attempt) FILTER (ok), 0) AS raw_rows
FROM attempts
GROUP BY ALL
