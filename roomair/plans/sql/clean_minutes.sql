WITH samples AS {{timed_samples}}
SELECT * FROM {{minutes_of_samples}}
