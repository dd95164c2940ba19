WITH levels AS (
    SELECT device_id, floor(epoch(time_) / 600) AS bucket, avg(co2) AS level
    FROM clean_readings
    WHERE isfinite(co2)
    GROUP BY ALL
    HAVING level > 500
), marked AS (
    SELECT *, (lag(bucket) OVER series = bucket - 1 AND lag(level) OVER series > level) IS NOT TRUE AS starts
    FROM levels
    WINDOW series AS (PARTITION BY device_id ORDER BY bucket)
)
SELECT device_id, to_timestamp(first_bucket * 600) AS decay_start, count(*) AS buckets, max(level) AS first_level,
       min(level) AS last_level, -regr_slope(ln(level - 420), (bucket - first_bucket) / 6) AS air_changes_per_hour
FROM (
    SELECT *, max(bucket) FILTER (starts) OVER (PARTITION BY device_id ORDER BY bucket) AS first_bucket FROM marked
)
GROUP BY device_id, first_bucket
HAVING buckets >= 4 AND first_level >= 800
