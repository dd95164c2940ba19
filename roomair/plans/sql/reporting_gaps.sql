SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT device_id, lag(instant) OVER (PARTITION BY device_id ORDER BY instant) AS gap_start, instant AS gap_end
    FROM {{timed_samples}}
)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 600e6
