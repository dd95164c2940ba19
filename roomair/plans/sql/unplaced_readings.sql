WITH readings AS (
    SELECT device_id, time_,
           CASE WHEN serial_number IS NULL THEN 'unknown_device'
                WHEN count(start_time) = 0 THEN 'never_deployed'
                WHEN time_ < min(start_time) THEN 'before_first'
                ELSE 'outside_periods' END AS reason
    FROM clean_readings LEFT JOIN devices USING (device_id) LEFT JOIN deployments USING (serial_number)
    GROUP BY device_id, time_, serial_number
    HAVING bool_or(time_ BETWEEN start_time AND coalesce(end_time, {{report_time}})) IS NOT TRUE
)
SELECT device_id, reason, count(*) AS readings, min(time_) AS first_time, max(time_) AS last_time
FROM readings
GROUP BY ALL
