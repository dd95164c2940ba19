SELECT serial_number, verbose_name, time_europe_london, area, room, air_quality, co2, humidity, temperature
FROM {{located_readings}}
WHERE contains(site, 'Theatre') AND time_europe_london BETWEEN TIMESTAMP '2021-07-09' AND TIMESTAMP '2021-07-10'
