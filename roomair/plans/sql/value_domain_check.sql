WITH texts AS {{stored_texts}}
SELECT table_name, column_name, rule, value, count(*) AS row_count
FROM (
    SELECT *, 'uuid' AS rule FROM texts
    WHERE column_name = 'device_id' AND NOT regexp_full_match(value, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    UNION ALL
    SELECT 'raw_samples', 'time_', time_, 'time' FROM {{sample_instants}} WHERE time_ IS NOT NULL AND instant IS NULL
    UNION ALL
    SELECT *, 'json' FROM texts WHERE column_name = 'object' AND NOT json_valid(value)
    UNION ALL
    SELECT *, 'length' FROM texts
    WHERE column_name NOT IN ('device_id', 'object', 'comments')
      AND length(value) > CASE column_name WHEN 'lorawan_datarate' THEN 16 WHEN 'description' THEN 256 ELSE 128 END
)
GROUP BY ALL
