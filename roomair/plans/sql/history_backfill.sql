WITH samples AS (SELECT *, {{instant_of_time_text}} AS instant FROM {{raw_hour_replace}})
SELECT * FROM clean_readings WHERE (time_ AT TIME ZONE 'UTC')::DATE != DATE '2021-10-31'
UNION ALL
SELECT * FROM {{minutes_of_samples}} WHERE (time_ AT TIME ZONE 'UTC')::DATE = DATE '2021-10-31'
