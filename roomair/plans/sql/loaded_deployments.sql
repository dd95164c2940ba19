-- The deployments that a load of all sheet exports inserts.
SELECT * EXCLUDE (export_id) FROM {{sheet_deployments}} JOIN {{newest_sheets}} USING (export_id)
