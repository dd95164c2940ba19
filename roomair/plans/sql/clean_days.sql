SELECT (time_ AT TIME ZONE 'Europe/London')::DATE AS day, count(*) AS row_count
FROM clean_readings
GROUP BY ALL
ORDER BY day
