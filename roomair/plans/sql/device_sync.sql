WITH register AS (FROM devices),
     merged AS (SELECT * EXCLUDE (refusal) FROM {{judged_entries}} WHERE refusal IS NULL)
SELECT *, try_cast(object AS JSON) ->> 'lastHeard' AS last_heard
FROM (FROM merged UNION ALL FROM register ANTI JOIN merged USING (device_id))
