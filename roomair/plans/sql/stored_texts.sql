-- Every text value of the four stored tables that is not null.
SELECT 'raw_samples' AS table_name, * FROM (
    UNPIVOT (SELECT device_id, time_, air_quality, lorawan_datarate, battery FROM raw_samples)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
UNION ALL
SELECT 'clean_readings', * FROM (UNPIVOT (SELECT device_id, air_quality FROM clean_readings) ON COLUMNS(*))
UNION ALL
SELECT 'devices', * FROM (UNPIVOT devices ON COLUMNS(*))
UNION ALL
SELECT 'deployments', * FROM (
    UNPIVOT (SELECT * EXCLUDE (start_time, end_time, height, co2_baseline, workspace_id) FROM deployments)
    ON COLUMNS(*)
)
