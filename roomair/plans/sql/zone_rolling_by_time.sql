SELECT DISTINCT ON (site, zone, time_) site, zone, time_,
       count(*) OVER ten_minutes AS readings_10_minutes, avg(co2) OVER ten_minutes AS co2_mean_10_minutes,
       min(co2) OVER one_hour AS co2_min_hour, max(co2) OVER one_hour AS co2_max_hour
FROM {{placed_readings}}
WHERE isfinite(co2)
WINDOW ten_minutes AS (PARTITION BY site, zone ORDER BY epoch_us(time_) RANGE 599999999 PRECEDING),
       one_hour AS (PARTITION BY site, zone ORDER BY epoch_us(time_) RANGE 3599999999 PRECEDING)
