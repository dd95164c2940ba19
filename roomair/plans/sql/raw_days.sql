SELECT time_[:10] AS day, count(*) AS row_count FROM raw_samples GROUP BY ALL ORDER BY day NULLS LAST
