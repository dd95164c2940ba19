-- The elements of every history, valid or not, as JSON and as raw columns.
SELECT *, {{instant_of_time_text}} AS instant,
       instant >= batch_hour AND instant < batch_hour + INTERVAL 1 HOUR AS in_hour
FROM (
    SELECT *, sample ->> 'time' AS time_,
           sample ->> 'AIR_QUALITY' AS air_quality,
           try_cast(sample ->> 'CO2' AS DOUBLE) AS co2,
           try_cast(sample ->> 'HUMIDITY' AS DOUBLE) AS humidity,
           try_cast(sample ->> 'TEMPERATURE' AS DOUBLE) AS temperature,
           sample ->> 'LORAWAN_DATARATE' AS lorawan_datarate,
           try_cast(sample ->> 'LORAWAN_RSSI' AS DOUBLE) AS lorawan_rssi,
           try_cast(sample ->> 'LORAWAN_SNR' AS DOUBLE) AS lorawan_snr,
           sample ->> 'BATTERY' AS battery,
           try_cast(sample ->> 'PM1' AS DOUBLE) AS pm1,
           try_cast(sample ->> 'PM25' AS DOUBLE) AS pm25,
           try_cast(sample ->> 'PM10' AS DOUBLE) AS pm10
    FROM (SELECT * EXCLUDE (history), unnest(json_extract(history, '$[*]')) AS sample FROM {{response_devices}})
)
