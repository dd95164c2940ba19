WITH samples AS {{loaded_samples}}
SELECT * FROM {{minutes_of_samples}}
