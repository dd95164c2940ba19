WITH current AS (
    SELECT snapshot_id
    FROM device_responses JOIN {{device_snapshot_check}} USING (snapshot_id)
    WHERE status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
), measurements AS (
    SELECT *, unnest(CASE WHEN len(listed) > 0 THEN listed ELSE [NULL] END) AS measurement
    FROM (
        SELECT *, json_extract(object, '$.currentMeasurements[*]') AS listed
        FROM {{snapshot_entries}} JOIN current USING (snapshot_id)
    )
)
SELECT object ->> '$.product.slug' AS product_slug, measurement ->> '$.field.fieldName' AS field_name,
       measurement ->> '$.field.unit' AS unit, count(DISTINCT device_id) AS devices,
       count(DISTINCT device_id) FILTER ((object ->> 'online') = 'true') AS online_devices,
       count(DISTINCT workspace_id) AS workspaces
FROM measurements
GROUP BY ALL
