WITH steps AS (
    SELECT device_id, time_, co2, epoch(time_) AS t0, lead(epoch(time_)) OVER series AS t1,
           lead(co2) OVER series AS next_co2
    FROM clean_readings
    WHERE isfinite(co2)
    WINDOW series AS (PARTITION BY device_id ORDER BY time_)
)
SELECT device_id, time_, co2, false AS interpolated FROM steps
UNION ALL
SELECT device_id, to_timestamp(t), co2 + (next_co2 - co2) * (t - t0) / (t1 - t0), true
FROM (SELECT *, (floor(t0 / 60) + unnest(range(1, 11))) * 60 AS t FROM steps WHERE t1 - t0 <= 600)
WHERE t < t1
