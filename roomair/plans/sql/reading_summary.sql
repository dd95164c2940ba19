SELECT column_name,
       CASE WHEN column_name = 'time_utc' THEN 'timestamp'
            WHEN column_name = 'time_europe_london' THEN 'timestamp_ntz'
            WHEN column_name = 'height' THEN 'decimal(4,2)'
            WHEN column_name IN ('co2', 'co2_excess', 'humidity', 'temperature') THEN 'double'
            ELSE 'string' END AS data_type,
       row_count, non_null
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (start_time))) FROM {{located_readings}})
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null
)
