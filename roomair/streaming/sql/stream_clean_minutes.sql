SELECT * FROM {{clean_minutes}}
