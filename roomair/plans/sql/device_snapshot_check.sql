WITH findings AS (
    SELECT snapshot_id,
           CASE WHEN least(count(device_id), count(serial_number), count(verbose_name)) < count(*) THEN 'missing_value'
                WHEN NOT bool_and(regexp_full_match(device_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'))
                    THEN 'bad_id'
                WHEN max(greatest(length(serial_number), length(verbose_name))) > 128 THEN 'too_long'
                WHEN least(count(DISTINCT device_id), count(DISTINCT serial_number), count(DISTINCT verbose_name))
                    < count(*) THEN 'repeated_key' END AS finding
    FROM {{snapshot_entries}}
    GROUP BY ALL
)
SELECT snapshot_id, CASE WHEN entries IS NULL THEN 'bad_body' ELSE coalesce(finding, 'accepted') END AS status, entries
FROM (SELECT snapshot_id, len({{device_list_of_body}}) AS entries FROM device_responses)
LEFT JOIN findings USING (snapshot_id)
