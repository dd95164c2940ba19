-- The devices of each history response. history is null if it is not JSON.
SELECT response_id, workspace_id, batch_hour, lower(device ->> 'id') AS device_id,
       device ->> 'serialNumber' AS serial_number, device ->> 'verboseName' AS verbose_name,
       try_cast(coalesce(nullif(device ->> 'history', ''), '[]') AS JSON) AS history, position
FROM (
    SELECT * EXCLUDE (listed), unnest(listed) AS device, generate_subscripts(listed, 1) AS position
    FROM (SELECT * EXCLUDE (body), {{device_list_of_body}} AS listed FROM history_responses)
)
