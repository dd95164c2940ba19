WITH loaded AS {{loaded_deployments}}
FROM deployments ANTI JOIN loaded USING (workspace_id)
UNION ALL BY NAME
FROM loaded
