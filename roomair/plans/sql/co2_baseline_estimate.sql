SELECT serial_number, start_time, count(*) AS readings,
       list(co2 ORDER BY co2)[(count(*) + 19) // 20] AS estimated_baseline, co2_baseline AS recorded_baseline,
       estimated_baseline - coalesce(co2_baseline, 0) AS correction
FROM {{placed_readings}}
WHERE isfinite(co2)
GROUP BY serial_number, start_time, co2_baseline
HAVING count(*) >= 30
