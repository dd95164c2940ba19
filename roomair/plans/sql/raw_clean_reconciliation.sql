WITH pairs AS (
    SELECT time_,
           CASE WHEN stored.device_id IS NULL THEN 'only_expected'
                WHEN expected.device_id IS NULL THEN 'only_stored'
                WHEN expected.air_quality = stored.air_quality AND expected.co2 = stored.co2
                     AND expected.humidity = stored.humidity AND expected.temperature = stored.temperature
                    THEN 'matching'
                ELSE 'differing' END AS kind
    FROM {{clean_minutes}} AS expected FULL JOIN clean_readings AS stored USING (device_id, time_)
)
SELECT (time_ AT TIME ZONE 'UTC')::DATE AS day,
       count(*) FILTER (kind = 'matching') AS matching, count(*) FILTER (kind = 'differing') AS differing,
       count(*) FILTER (kind = 'only_expected') AS only_expected, count(*) FILTER (kind = 'only_stored') AS only_stored
FROM pairs
GROUP BY ALL
