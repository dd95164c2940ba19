SELECT DISTINCT device_id, instant AS time_, air_quality, co2, humidity, temperature FROM {{timed_samples}}
