SELECT * EXCLUDE (start_time),
       min(COLUMNS('^(co2|humidity|temperature)$')) OVER area_day AS "\1_area_min",
       avg(COLUMNS('^(co2|humidity|temperature)$')) OVER area_day AS "\1_area_mean",
       max(COLUMNS('^(co2|humidity|temperature)$')) OVER area_day AS "\1_area_max",
       min(COLUMNS('^(co2|humidity|temperature)$')) OVER zone_day AS "\1_zone_min",
       avg(COLUMNS('^(co2|humidity|temperature)$')) OVER zone_day AS "\1_zone_mean",
       max(COLUMNS('^(co2|humidity|temperature)$')) OVER zone_day AS "\1_zone_max",
       avg(co2) OVER (zone_rows ROWS 5 PRECEDING) AS co2_mean_rolling_5_rows,
       min(co2) OVER (zone_rows ROWS 30 PRECEDING) AS co2_min_rolling_30_rows,
       max(co2) OVER (zone_rows ROWS 30 PRECEDING) AS co2_max_rolling_30_rows
FROM {{located_readings}}
WINDOW area_day AS (PARTITION BY area, time_europe_london::DATE),
       zone_day AS (PARTITION BY zone, time_europe_london::DATE),
       zone_rows AS (PARTITION BY zone ORDER BY time_utc, device_id, start_time NULLS FIRST)
