SELECT area, isodow(local_day)::INT AS weekday, hour(time_ AT TIME ZONE 'Europe/London')::INT AS hour,
       count(*) AS readings, avg(co2) AS co2_mean, list(co2 ORDER BY co2)[(count(*) + 1) // 2] AS co2_median,
       list(co2 ORDER BY co2)[(95 * count(*) + 99) // 100] AS co2_p95
FROM {{placed_readings}}
WHERE isfinite(co2)
GROUP BY 1, 2, 3
