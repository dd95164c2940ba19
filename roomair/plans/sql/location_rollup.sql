SELECT (4 - bit_count(grouping(city, site, area, zone)))::INT AS level, city, site, area, zone,
       count(*) AS readings, count(DISTINCT device_id) AS devices,
       avg(co2) FILTER (isfinite(co2)) AS co2_mean, max(co2) FILTER (isfinite(co2)) AS co2_max,
       avg(co2 - coalesce(co2_baseline, 0)) FILTER (isfinite(co2)) AS excess_mean
FROM {{placed_readings}}
GROUP BY ROLLUP (city, site, area, zone)
