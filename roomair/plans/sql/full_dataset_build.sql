WITH register AS (FROM devices LIMIT 0)
SELECT * EXCLUDE (start_time) FROM (
    WITH clean_readings AS {{hourly_ingest}},
         devices AS (FROM {{judged_entries}} WHERE refusal IS NULL),
         deployments AS {{loaded_deployments}}
    FROM {{located_readings}}
)
