SELECT * EXCLUDE (workspace_id, batch_hour, position, sample, instant, in_hour)
FROM {{response_samples}}
WHERE response_id IN (SELECT response_id FROM {{accepted_responses}})
