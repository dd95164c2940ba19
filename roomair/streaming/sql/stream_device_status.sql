SELECT device_id, count(*) AS deliveries, min(instant) AS first_seen, max(instant) AS last_seen,
       last(co2 ORDER BY instant, received_at, co2) FILTER (isfinite(co2)) AS last_co2,
       last(battery ORDER BY instant, received_at, battery) FILTER (battery IS NOT NULL) AS last_battery
FROM {{timed_samples}}
GROUP BY device_id
