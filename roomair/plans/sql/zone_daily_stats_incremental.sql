SELECT site, zone, (time_ AT TIME ZONE 'UTC')::DATE AS day, count(*) AS readings,
       min(COLUMNS('^(co2|humidity|temperature)$')) AS "\1_min",
       avg(COLUMNS('^(co2|humidity|temperature)$')) AS "\1_mean",
       max(COLUMNS('^(co2|humidity|temperature)$')) AS "\1_max"
FROM (
    SELECT site, zone, time_, if(isfinite(co2), co2, NULL) AS co2, if(isfinite(humidity), humidity, NULL) AS humidity,
           if(isfinite(temperature), temperature, NULL) AS temperature
    FROM {{placed_readings}}
)
GROUP BY 1, 2, 3
