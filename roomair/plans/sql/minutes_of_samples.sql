-- The complete minutes of a relation named samples, which the enclosing statement defines.
SELECT device_id, date_trunc('minute', instant) AS time_, max(air_quality) AS air_quality,
       max(co2) AS co2, max(humidity) AS humidity, max(temperature) AS temperature
FROM samples
GROUP BY 1, 2
HAVING least(count(air_quality), count(co2), count(humidity), count(temperature)) > 0
