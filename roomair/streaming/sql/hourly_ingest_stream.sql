SELECT * FROM {{hourly_ingest}}
