-- Each clean reading with every deployment that holds it.
SELECT clean_readings.*, deployments.*, (time_ AT TIME ZONE 'Europe/London')::DATE AS local_day
FROM clean_readings JOIN devices USING (device_id) JOIN deployments USING (serial_number)
WHERE time_ BETWEEN start_time AND coalesce(end_time, {{report_time}})
