WITH counted AS (
    SELECT 'raw' AS object_name, 'table' AS kind, to_json(counts) AS row_counts
    FROM (SELECT count(COLUMNS(* EXCLUDE (workspace_id, received_at)) IS NULL) FROM raw_samples) AS counts
    UNION ALL
    SELECT 'clean', 'table', to_json(counts) FROM (SELECT count(COLUMNS(*) IS NULL) FROM clean_readings) AS counts
    UNION ALL
    SELECT 'device', 'table', to_json(counts) FROM (SELECT count(COLUMNS(*) IS NULL) FROM devices) AS counts
    UNION ALL
    SELECT 'deployment', 'table', to_json(counts)
    FROM (SELECT count(COLUMNS(* EXCLUDE (workspace_id)) IS NULL) FROM deployments) AS counts
    UNION ALL
    SELECT 'reading', 'view', to_json(counts) FROM (SELECT count(COLUMNS(*) IS NULL) FROM {{reading_view}}) AS counts
    UNION ALL
    SELECT 'device_deployment', 'view', to_json(counts)
    FROM (SELECT count(COLUMNS(*) IS NULL) FROM {{device_deployment_view}}) AS counts
)
SELECT object_name, kind, column_name, (row_counts ->> column_name)::BIGINT AS row_count
FROM (SELECT *, unnest(json_keys(row_counts)) AS column_name FROM counted)
