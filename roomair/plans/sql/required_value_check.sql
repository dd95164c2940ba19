WITH counts (table_name, column_name, row_count, filled_rows, empty_rows) AS (
    SELECT 'raw_samples', 'device_id', count(*), count(device_id), count_if(device_id = '') FROM raw_samples
    UNION ALL SELECT 'raw_samples', 'time_', count(*), count(time_), count_if(time_ = '') FROM raw_samples
    UNION ALL SELECT 'clean_readings', 'device_id', count(*), count(device_id), count_if(device_id = '')
              FROM clean_readings
    UNION ALL SELECT 'clean_readings', 'time_', count(*), count(time_), 0 FROM clean_readings
    UNION ALL SELECT 'devices', 'device_id', count(*), count(device_id), count_if(device_id = '') FROM devices
    UNION ALL SELECT 'devices', 'serial_number', count(*), count(serial_number), count_if(serial_number = '')
              FROM devices
    UNION ALL SELECT 'devices', 'verbose_name', count(*), count(verbose_name), count_if(verbose_name = '')
              FROM devices
    UNION ALL SELECT 'devices', 'object', count(*), count(object), count_if(object = '') FROM devices
    UNION ALL SELECT 'deployments', 'serial_number', count(*), count(serial_number), count_if(serial_number = '')
              FROM deployments
    UNION ALL SELECT 'deployments', 'start_time', count(*), count(start_time), 0 FROM deployments
)
SELECT table_name, column_name, row_count, row_count - filled_rows AS null_rows,
       coalesce(empty_rows, 0)::BIGINT AS empty_rows, null_rows = 0 AS passed
FROM counts
