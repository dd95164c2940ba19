-- The samples that a load of all history responses inserts into the raw table.
SELECT * FROM {{response_samples}}
WHERE in_hour AND response_id IN (SELECT response_id FROM {{accepted_responses}} WHERE recency = 1)
