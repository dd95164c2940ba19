SELECT device_id, time_, co2, median(co2) OVER nearby AS local_median, count(*) OVER nearby AS neighbours
FROM clean_readings
WHERE isfinite(co2)
WINDOW nearby AS (
    PARTITION BY device_id ORDER BY epoch_us(time_) RANGE BETWEEN 600000000 PRECEDING AND 600000000 FOLLOWING
)
QUALIFY neighbours >= 5 AND abs(co2 - local_median) > 300
