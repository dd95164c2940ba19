WITH periods AS (
    SELECT *, true AS is_old FROM deployments UNION ALL BY NAME SELECT *, false AS is_old FROM {{deployment_sync}}
), locations AS (
    SELECT device_id, time_, is_old, [coalesce(site, ''), coalesce(area, ''), coalesce(zone, '')] AS location
    FROM clean_readings JOIN devices USING (device_id) JOIN periods USING (serial_number)
    WHERE time_ BETWEEN start_time AND coalesce(end_time, {{report_time}})
), sets AS (
    SELECT device_id, time_, list(DISTINCT location ORDER BY location) FILTER (is_old) AS old_set,
           list(DISTINCT location ORDER BY location) FILTER (NOT is_old) AS new_set
    FROM locations
    GROUP BY ALL
)
SELECT device_id, (time_ AT TIME ZONE 'Europe/London')::DATE AS day, count(*) FILTER (old_set IS NULL) AS gained,
       count(*) FILTER (new_set IS NULL) AS lost, count(*) FILTER (old_set != new_set) AS moved
FROM sets
WHERE old_set IS DISTINCT FROM new_set
GROUP BY ALL
