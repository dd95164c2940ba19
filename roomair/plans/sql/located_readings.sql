SELECT device_id, devices.serial_number, devices.verbose_name, time_ AS time_utc,
       timezone('Europe/London', time_) AS time_europe_london, city, site, area, room, floor, zone, height,
       description, comments, person, air_quality, co2, co2 - coalesce(co2_baseline, 0) AS co2_excess,
       humidity, temperature, start_time
FROM clean_readings
LEFT JOIN devices USING (device_id)
LEFT JOIN deployments
    ON deployments.serial_number = devices.serial_number
    AND time_ >= start_time AND time_ <= coalesce(end_time, {{report_time}})
