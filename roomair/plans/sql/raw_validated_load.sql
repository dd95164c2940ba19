SELECT * EXCLUDE (workspace_id, received_at, instant) REPLACE (lower(device_id) AS device_id)
FROM {{timed_samples}}
WHERE regexp_full_match(device_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
  AND (length(air_quality) > 128 OR length(battery) > 128 OR length(lorawan_datarate) > 16) IS NOT TRUE
QUALIFY 1 = row_number() OVER (
    PARTITION BY lower(device_id), time_
    ORDER BY received_at DESC, air_quality DESC, co2 DESC, humidity DESC, temperature DESC, lorawan_datarate DESC,
             lorawan_rssi DESC, lorawan_snr DESC, battery DESC, pm1 DESC, pm25 DESC, pm10 DESC
)
