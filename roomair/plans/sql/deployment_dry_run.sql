SELECT workspace_id, serial_number, start_time,
       CASE WHEN stored.workspace_id IS NULL THEN 'added'
            WHEN proposed.workspace_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN array_to_string(
           [name FOR name IN list_sort(json_keys(to_json(stored)))
                 IF (to_json(stored) ->> name) IS DISTINCT FROM (to_json(proposed) ->> name)], ','
       ) END AS changed_columns
FROM deployments AS stored
FULL JOIN {{deployment_sync}} AS proposed USING (workspace_id, serial_number, start_time)
WHERE changed_columns IS DISTINCT FROM ''
