WITH pairs AS (
    SELECT response_id,
           lag(response_id) OVER (PARTITION BY workspace_id, batch_hour ORDER BY recency DESC) AS previous_id,
           workspace_id, batch_hour
    FROM {{accepted_responses}}
    QUALIFY previous_id IS NOT NULL
), samples AS (
    SELECT response_id AS source, device_id, time_,
           (air_quality, co2, humidity, temperature, lorawan_datarate, lorawan_rssi, lorawan_snr,
            battery, pm1, pm25, pm10) AS metrics
    FROM {{response_samples}}
), matched AS (
    SELECT response_id,
           CASE WHEN earlier.source IS NULL THEN 'added'
                WHEN later.source IS NULL THEN 'removed'
                WHEN earlier.metrics IS DISTINCT FROM later.metrics THEN 'changed'
                ELSE 'unchanged' END AS change
    FROM (SELECT response_id, samples.* FROM pairs JOIN samples ON source = previous_id) AS earlier
    FULL JOIN (SELECT response_id, samples.* FROM pairs JOIN samples ON source = response_id) AS later
        USING (response_id, device_id, time_)
)
SELECT pairs.*,
       count(*) FILTER (change = 'added') AS added, count(*) FILTER (change = 'removed') AS removed,
       count(*) FILTER (change = 'changed') AS changed, count(*) FILTER (change = 'unchanged') AS unchanged
FROM pairs LEFT JOIN matched USING (response_id)
GROUP BY ALL
