WITH synced_devices AS (SELECT * EXCLUDE (last_heard) FROM {{device_sync}}),
     synced_deployments AS {{deployment_sync}}
FROM (
    WITH devices AS (FROM synced_devices), deployments AS (FROM synced_deployments)
    FROM {{device_deployment_view}}
)
