WITH minutes AS (
    SELECT device_id, date_trunc('minute', instant) AS minute, count(*) AS samples,
           max(air_quality) IS NULL AS no_label, max(co2) IS NULL AS no_gas,
           max(humidity) IS NULL AS no_moisture, max(temperature) IS NULL AS no_heat
    FROM {{timed_samples}}
    GROUP BY ALL
)
SELECT device_id, (minute AT TIME ZONE 'UTC')::DATE AS day, sum(samples)::BIGINT AS samples, count(*) AS minutes,
       count(*) FILTER (NOT (no_label OR no_gas OR no_moisture OR no_heat)) AS kept,
       count(*) FILTER (no_label) AS no_air_quality, count(*) FILTER (no_gas) AS no_co2,
       count(*) FILTER (no_moisture) AS no_humidity, count(*) FILTER (no_heat) AS no_temperature
FROM minutes
GROUP BY ALL
