SELECT device_id, serial_number, devices.verbose_name, start_time, end_time, site, area, room, zone,
       row_number() OVER (PARTITION BY device_id ORDER BY start_time DESC) AS latest_
FROM devices LEFT JOIN deployments USING (serial_number)
