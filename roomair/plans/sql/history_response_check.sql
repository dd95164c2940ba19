WITH histories AS (
    SELECT response_id, bool_or(json_type(history) IS DISTINCT FROM 'ARRAY') AS not_array
    FROM {{response_devices}}
    GROUP BY ALL
), samples AS (
    SELECT response_id, count(*) AS samples, count(*) FILTER (NOT in_hour) AS outside_hour,
           count(DISTINCT (device_id, time_)) AS keys,
           bool_or(json_type(sample) != 'OBJECT') AS not_object,
           bool_or(
               NOT regexp_full_match(coalesce(device_id, ''), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
               OR instant IS NULL
               OR length(air_quality) > 128 OR length(battery) > 128 OR length(lorawan_datarate) > 16
               OR list_count([co2, humidity, temperature, lorawan_rssi, lorawan_snr, pm1, pm25, pm10])
                  < list_count(sample ->> [
                      'CO2', 'HUMIDITY', 'TEMPERATURE', 'LORAWAN_RSSI', 'LORAWAN_SNR', 'PM1', 'PM25', 'PM10'
                  ])
           ) AS bad_sample
    FROM {{response_samples}}
    GROUP BY ALL
)
SELECT response_id,
       CASE WHEN {{device_list_of_body}} IS NULL THEN 'bad_body'
            WHEN not_array OR not_object THEN 'bad_history'
            WHEN bad_sample THEN 'bad_sample'
            WHEN keys < samples.samples THEN 'repeated_key'
            ELSE 'accepted' END AS status,
       CASE WHEN status = 'accepted' THEN coalesce(samples.samples, 0) END AS samples,
       CASE WHEN status = 'accepted' THEN coalesce(samples.outside_hour, 0) END AS outside_hour
FROM history_responses LEFT JOIN histories USING (response_id) LEFT JOIN samples USING (response_id)
