SELECT * FROM clean_readings
WHERE NOT (time_ >= TIMESTAMPTZ '2021-10-18 00:00:00Z' AND time_ < TIMESTAMPTZ '2021-10-31 01:00:00Z')
UNION ALL
SELECT * FROM {{clean_minutes}}
WHERE time_ >= TIMESTAMPTZ '2021-10-18 00:00:00Z' AND time_ < TIMESTAMPTZ '2021-10-31 01:00:00Z'
