WITH compared AS (
    SELECT own.serial_number, own.start_time, own.end_time, own.end_time < own.start_time AS inverted,
           bool_or(earlier.start_time IS NOT NULL AND earlier.end_time IS NULL) AS any_open,
           max(earlier.end_time) AS reach
    FROM deployments AS own
    LEFT JOIN deployments AS earlier
        ON earlier.serial_number = own.serial_number AND earlier.start_time < own.start_time
        AND (earlier.end_time < earlier.start_time) IS NOT TRUE
    GROUP BY ALL
)
SELECT serial_number, start_time, end_time,
       CASE WHEN inverted THEN 'inverted'
            WHEN any_open OR reach > start_time THEN 'overlap'
            WHEN reach = start_time THEN 'handover'
            WHEN reach < start_time THEN 'gap' END AS issue,
       CASE WHEN inverted OR any_open THEN NULL ELSE reach END AS covered_until
FROM compared
WHERE issue IS NOT NULL
