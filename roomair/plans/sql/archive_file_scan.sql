SELECT workspace_id, batch_hour, position::INT AS position, device_id, serial_number, verbose_name,
       json_array_length(history)::BIGINT AS samples
FROM {{response_devices}}
WHERE response_id IN (SELECT response_id FROM {{accepted_responses}} WHERE recency = 1)
  AND batch_hour >= TIMESTAMPTZ '2021-10-30 23:00:00Z' AND batch_hour < TIMESTAMPTZ '2021-10-31 11:00:00Z'
