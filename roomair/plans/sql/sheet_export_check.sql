WITH findings AS (
    SELECT export_id,
           CASE WHEN count(DISTINCT field) FILTER (field IN ('serial_number', 'start_date', 'name')) < 3
                    THEN 'missing_header'
                WHEN bool_or(field = 'serial_number' AND value IS NULL
                             OR field = 'start_date' AND coalesce(value, '') = '') THEN 'missing_value'
                WHEN bool_or(field IN ('start_date', 'end_date') AND value != '' AND midnight IS NULL)
                    THEN 'bad_date'
                WHEN bool_or(field IN ('height', 'co2_baseline') AND value != '' AND number IS NULL)
                    THEN 'bad_number'
                WHEN bool_or(field = 'description' AND length(value) > 256
                             OR field IN ('serial_number', 'name', 'city', 'site', 'area', 'floor', 'room',
                                          'zone', 'person') AND length(value) > 128) THEN 'too_long' END AS finding
    FROM {{typed_cells}}
    GROUP BY ALL
), repeats AS (
    SELECT DISTINCT export_id, 'repeated_key' AS repeated
    FROM {{sheet_deployments}}
    GROUP BY export_id, serial_number, start_time
    HAVING count(*) > 1
)
SELECT export_id,
       CASE WHEN coalesce(len(grid), 0) = 0 THEN 'no_header'
            WHEN len(grid) = 1 THEN 'no_rows'
            WHEN coalesce(len(grid[1]), 0) = 0 THEN 'missing_header'
            ELSE coalesce(finding, repeated, 'accepted') END AS status,
       greatest(len(grid) - 1, 0) AS data_rows
FROM deployment_sheets LEFT JOIN findings USING (export_id) LEFT JOIN repeats USING (export_id)
