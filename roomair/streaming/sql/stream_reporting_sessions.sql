WITH marked AS (
    SELECT device_id, instant,
           epoch_us(instant) - epoch_us(lag(instant) OVER (PARTITION BY device_id ORDER BY instant)) >= 1800e6 AS starts
    FROM {{timed_samples}}
)
SELECT device_id, min(instant) AS session_start, max(instant) AS session_end, count(*) AS deliveries
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY instant) AS number FROM marked)
GROUP BY device_id, number
