SELECT area, time_europe_london::DATE AS day, count(*) AS readings,
       min(COLUMNS('^(co2|humidity|temperature)$')) AS "\1_min",
       avg(COLUMNS('^(co2|humidity|temperature)$')) AS "\1_mean",
       max(COLUMNS('^(co2|humidity|temperature)$')) AS "\1_max"
FROM {{located_readings}}
GROUP BY 1, 2
