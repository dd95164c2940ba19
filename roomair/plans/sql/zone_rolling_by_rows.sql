SELECT zone, time_utc, device_id, start_time, co2,
       avg(co2) OVER (zone_rows ROWS 5 PRECEDING) AS co2_mean_rolling_5_rows,
       min(co2) OVER (zone_rows ROWS 30 PRECEDING) AS co2_min_rolling_30_rows,
       max(co2) OVER (zone_rows ROWS 30 PRECEDING) AS co2_max_rolling_30_rows
FROM {{located_readings}}
WINDOW zone_rows AS (PARTITION BY zone ORDER BY time_utc, device_id, start_time NULLS FIRST)
