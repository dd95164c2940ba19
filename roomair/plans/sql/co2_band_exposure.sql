WITH steps AS (
    SELECT device_id, time_, epoch(lead(time_) OVER (PARTITION BY device_id ORDER BY time_)) - epoch(time_) AS step
    FROM clean_readings
    WHERE isfinite(co2)
), bands AS (
    SELECT site, local_day AS day,
           CASE WHEN co2 <= 800 THEN 'low' WHEN co2 <= 1500 THEN 'raised' ELSE 'high' END AS band,
           sum(CASE WHEN step <= 600 THEN step / 60 ELSE 2 END) AS sensor_minutes
    FROM {{placed_readings}} JOIN steps USING (device_id, time_)
    GROUP BY ALL
)
SELECT *, sensor_minutes / sum(sensor_minutes) OVER (PARTITION BY site, day) AS share FROM bands
