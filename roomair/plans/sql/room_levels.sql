-- Each device's greatest CO2 per named room and two-minute slot.
SELECT site, room, floor(epoch(time_) / 120) AS slot, device_id, max(co2) AS level
FROM {{placed_readings}}
WHERE isfinite(co2) AND site != '' AND room != ''
GROUP BY ALL
