SELECT devices.* EXCLUDE (object),
       deployments.* EXCLUDE (serial_number, verbose_name, co2_baseline, workspace_id),
       row_number() OVER (PARTITION BY device_id ORDER BY start_time DESC, workspace_id) AS latest_
FROM devices LEFT JOIN deployments USING (serial_number)
QUALIFY latest_ = 1
