WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT device_id, serial_number FROM (FROM devices UNION ALL BY NAME FROM {{accepted_entries}})
), reached (device_id, other_id) AS (
    SELECT device_id, device_id FROM pairs
    UNION
    SELECT reached.device_id, linked.device_id
    FROM reached
    JOIN pairs ON pairs.device_id = other_id
    JOIN pairs AS linked ON linked.serial_number = pairs.serial_number
)
SELECT reached.device_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_devices,
       count(DISTINCT serial_number) AS group_serials
FROM reached JOIN pairs ON pairs.device_id = other_id
GROUP BY ALL
