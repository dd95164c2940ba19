SELECT device_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_samples
GROUP BY device_id
QUALIFY estimated_rows * 100 >= total_rows
