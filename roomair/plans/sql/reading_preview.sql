SELECT (row_number() OVER (ORDER BY time_utc, device_id, start_time NULLS FIRST))::INT AS position,
       device_id, serial_number, time_utc, time_europe_london, site, zone, co2
FROM {{located_readings}}
QUALIFY position <= 5
