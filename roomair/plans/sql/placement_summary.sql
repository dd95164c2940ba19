WITH readings AS {{placed_readings}},
labels AS (
    SELECT serial_number, start_time, air_quality AS usual_air_quality
    FROM readings
    WHERE air_quality IS NOT NULL
    GROUP BY serial_number, start_time, air_quality
    QUALIFY row_number() OVER (PARTITION BY serial_number, start_time ORDER BY count(*) DESC, air_quality) = 1
)
SELECT serial_number, start_time, deployments.site, deployments.zone, count(time_) AS readings,
       count(DISTINCT local_day) AS days, min(time_) AS first_time, max(time_) AS last_time,
       avg(co2 - coalesce(deployments.co2_baseline, 0)) FILTER (isfinite(co2)) AS excess_mean, usual_air_quality
FROM deployments
LEFT JOIN readings USING (serial_number, start_time)
LEFT JOIN labels USING (serial_number, start_time)
GROUP BY ALL
