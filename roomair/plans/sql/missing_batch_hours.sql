WITH expected AS (
    SELECT workspace_id, unnest((
        SELECT generate_series(min(batch_hour), max(batch_hour), INTERVAL 1 HOUR) FROM history_responses
    )) AS batch_hour
    FROM (SELECT DISTINCT workspace_id FROM history_responses)
), missing AS (
    SELECT *, epoch(batch_hour) / 3600 - row_number() OVER (PARTITION BY workspace_id ORDER BY batch_hour) AS run
    FROM expected ANTI JOIN {{accepted_responses}} USING (workspace_id, batch_hour)
)
SELECT workspace_id, min(batch_hour) AS first_hour, max(batch_hour) AS last_hour, count(*) AS hours,
       count(fetched) AS rejected_hours
FROM missing
LEFT JOIN (SELECT DISTINCT workspace_id, batch_hour, true AS fetched FROM history_responses)
    USING (workspace_id, batch_hour)
GROUP BY workspace_id, run
