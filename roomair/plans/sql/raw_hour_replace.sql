SELECT device_id, time_, air_quality, co2, humidity, temperature, lorawan_datarate, lorawan_rssi, lorawan_snr,
       battery, pm1, pm25, pm10, workspace_id
FROM (
    SELECT stored.*
    FROM {{sample_instants}} AS stored
    ANTI JOIN {{accepted_responses}} AS loaded
        ON stored.workspace_id = loaded.workspace_id AND date_trunc('hour', instant) = batch_hour
    UNION ALL BY NAME
    SELECT * FROM {{loaded_samples}}
)
