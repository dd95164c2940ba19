SELECT rule, first_value, second_value, count(*) AS copies
FROM (
    SELECT 'raw_key', device_id, time_ FROM raw_samples
    UNION ALL SELECT 'clean_key', device_id, strftime(time_ AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
              FROM clean_readings
    UNION ALL SELECT 'deployment_key', serial_number, strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
              FROM deployments
    UNION ALL SELECT 'device_id', device_id, '' FROM devices
    UNION ALL SELECT 'serial_number', serial_number, '' FROM devices
    UNION ALL SELECT 'verbose_name', verbose_name, '' FROM devices
) AS keys (rule, first_value, second_value)
WHERE first_value IS NOT NULL AND second_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
