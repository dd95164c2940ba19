SELECT response_id, device_id, time_, metric,
       CASE WHEN NOT is_text THEN try_cast(sample ->> metric AS DOUBLE) END AS number_value,
       CASE WHEN is_text THEN sample ->> metric END AS text_value
FROM {{response_samples}}
JOIN (
    VALUES ('CO2', false), ('TEMPERATURE', false), ('AIR_QUALITY', true), ('HUMIDITY', false),
           ('LORAWAN_SNR', false), ('LORAWAN_DATARATE', true), ('LORAWAN_RSSI', false)
) AS selected (metric, is_text) ON (sample ->> metric) IS NOT NULL
WHERE response_id IN (SELECT response_id FROM {{accepted_responses}} WHERE recency = 1)
