WITH marked AS (
    SELECT *, ([co2, humidity, temperature] = lag([co2, humidity, temperature]) OVER series
               AND epoch(time_) - epoch(lag(time_) OVER series) <= 600) IS NOT TRUE AS starts
    FROM clean_readings
    WHERE isfinite(co2) AND isfinite(humidity) AND isfinite(temperature)
    WINDOW series AS (PARTITION BY device_id ORDER BY time_)
)
SELECT device_id, min(time_) AS run_start, max(time_) AS run_end, count(*) AS readings, co2, humidity, temperature
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY device_id ORDER BY time_) AS run FROM marked)
GROUP BY device_id, run, co2, humidity, temperature
HAVING count(*) >= 10
