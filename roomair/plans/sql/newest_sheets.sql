-- The newest export of each workspace that may be loaded.
SELECT export_id, workspace_id
FROM deployment_sheets JOIN {{sheet_export_check}} USING (export_id)
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY exported_at DESC, export_id DESC) = 1
