SELECT device_id, to_timestamp(floor(epoch(instant) / 120) * 120) AS time_, max(air_quality) AS air_quality,
       max(co2) AS co2, max(humidity) AS humidity, max(temperature) AS temperature,
       count(DISTINCT instant) AS instants
FROM {{timed_samples}}
GROUP BY 1, 2
HAVING least(count(air_quality), count(co2), count(humidity), count(temperature)) > 0
