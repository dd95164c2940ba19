SELECT site, zone, window_start, count(*) AS readings, min(co2) AS co2_min, avg(co2) AS co2_mean, max(co2) AS co2_max
FROM (
    SELECT site, zone, co2, to_timestamp((floor(epoch(time_) / 600) - unnest(range(6))) * 600) AS window_start
    FROM {{placed_readings}}
    WHERE isfinite(co2)
)
GROUP BY ALL
