WITH uplinks AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, day, lorawan_datarate) AS rate_uplinks
    FROM (
        SELECT DISTINCT device_id, instant, (instant AT TIME ZONE 'UTC')::DATE AS day,
               lorawan_datarate, lorawan_rssi AS rssi, lorawan_snr AS snr
        FROM {{timed_samples}}
    )
)
SELECT device_id, day, count(*) AS uplinks, min(rssi) FILTER (isfinite(rssi)) AS rssi_min,
       avg(rssi) FILTER (isfinite(rssi)) AS rssi_mean, avg(snr) FILTER (isfinite(snr)) AS snr_mean,
       any_value(lorawan_datarate ORDER BY rate_uplinks DESC, lorawan_datarate) AS usual_datarate
FROM uplinks
GROUP BY ALL
