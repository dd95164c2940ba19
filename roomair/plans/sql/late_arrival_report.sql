WITH delays AS (
    SELECT (instant AT TIME ZONE 'UTC')::DATE AS day,
           floor((epoch_us(min(received_at)) - epoch_us(instant)) / 1e6)::BIGINT AS delay
    FROM {{timed_samples}}
    GROUP BY device_id, instant
)
SELECT day, count(*) AS samples, count(*) FILTER (delay > 7200) AS late_samples,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM delays
GROUP BY day
