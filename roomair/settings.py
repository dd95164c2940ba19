"""Defaults shared by the jobs. Jobs take them as arguments, so a caller can override any of them."""

# Time zone for dates in sheets, times shown to researchers and the day boundaries of daily statistics.
LOCAL_TIME_ZONE = "Europe/London"

# Open-ended placements end at a job's ``as_of``, which defaults to the current time. To reproduce a set of
# reports, set this environment variable to an ISO 8601 timestamp, which every job then uses as the current time.
NOW_ENV_VAR = "ROOMAIR_NOW"

# Metrics extracted from history responses, using the sensor service's names.
SELECTED_METRICS = (
    "CO2",
    "TEMPERATURE",
    "AIR_QUALITY",
    "HUMIDITY",
    "LORAWAN_SNR",
    "LORAWAN_DATARATE",
    "LORAWAN_RSSI",
)

# CO2 levels in ppm: the outdoor baseline, the upper limit for good ventilation, and the threshold for poor ventilation.
OUTDOOR_CO2 = 420.0
FRESH_CO2 = 800.0
HIGH_CO2 = 1500.0

# Sensors log about every two minutes. An interval longer than this counts as a gap in the time series.
MAX_STEP_SECONDS = 600
