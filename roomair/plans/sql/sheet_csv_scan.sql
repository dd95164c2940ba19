SELECT * EXCLUDE (row_no)
FROM (
    PIVOT (
        SELECT workspace_id, row_no, field, nullif(value, '') AS value
        FROM {{sheet_records}} JOIN {{newest_sheets}} USING (export_id)
    )
    ON field IN ('serial_number', 'start_date', 'end_date', 'name', 'city', 'site', 'area', 'floor', 'room',
                 'zone', 'description', 'height', 'comments', 'person', 'co2_baseline')
    USING max(value)
)
