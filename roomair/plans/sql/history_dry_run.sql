WITH batches AS (
    SELECT workspace_id, batch_hour, response_id FROM {{accepted_responses}} WHERE recency = 1
), copies AS (
    SELECT workspace_id, batch_hour, count(*) FILTER (is_stored) AS stored, count(*) FILTER (NOT is_stored) AS proposed
    FROM (
        SELECT *, date_trunc('hour', instant) AS batch_hour, true AS is_stored FROM {{timed_samples}}
        UNION ALL BY NAME
        SELECT *, false AS is_stored FROM {{loaded_samples}}
    )
    GROUP BY workspace_id, batch_hour, device_id, time_, air_quality, co2, humidity, temperature,
             lorawan_datarate, lorawan_rssi, lorawan_snr, battery, pm1, pm25, pm10
)
SELECT workspace_id, batch_hour, response_id,
       coalesce(sum(proposed - least(stored, proposed)), 0)::BIGINT AS added,
       coalesce(sum(stored - least(stored, proposed)), 0)::BIGINT AS removed,
       coalesce(sum(least(stored, proposed)), 0)::BIGINT AS unchanged
FROM batches LEFT JOIN copies USING (workspace_id, batch_hour)
GROUP BY ALL
