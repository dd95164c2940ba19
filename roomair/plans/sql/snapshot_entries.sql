-- The entries of every device snapshot, valid or not.
SELECT snapshot_id, workspace_id, fetched_at, lower(entry ->> 'id') AS device_id,
       entry ->> 'serialNumber' AS serial_number, entry ->> 'verboseName' AS verbose_name, entry::VARCHAR AS object
FROM (SELECT * EXCLUDE (body), unnest({{device_list_of_body}}) AS entry FROM device_responses)
