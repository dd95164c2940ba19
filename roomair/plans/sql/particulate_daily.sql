WITH minutes AS (
    SELECT device_id, date_trunc('minute', instant) AS minute, max(pm1) FILTER (isfinite(pm1)) AS pm1,
           max(pm25) FILTER (isfinite(pm25)) AS pm25, max(pm10) FILTER (isfinite(pm10)) AS pm10
    FROM {{timed_samples}}
    GROUP BY ALL
)
SELECT site, (minute AT TIME ZONE 'Europe/London')::DATE AS day, count(*) AS minutes,
       count(DISTINCT device_id) AS devices, avg(pm1) AS pm1_mean, avg(pm25) AS pm25_mean, avg(pm10) AS pm10_mean,
       max(pm25) AS pm25_max
FROM minutes JOIN devices USING (device_id) JOIN deployments USING (serial_number)
WHERE pm1 + pm25 + pm10 IS NOT NULL AND minute BETWEEN start_time AND coalesce(end_time, {{report_time}})
GROUP BY ALL
