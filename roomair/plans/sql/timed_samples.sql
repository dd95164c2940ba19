-- The raw samples whose time is readable.
SELECT * FROM {{sample_instants}} WHERE instant IS NOT NULL
