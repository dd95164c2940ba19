-- A spell ends with a reading of fresh air, and holds at most one alert.
WITH spells AS (
    SELECT *, min(time_) FILTER (co2 < 800) OVER (PARTITION BY device_id ORDER BY time_ DESC) AS cleared_at
    FROM clean_readings
    WHERE isfinite(co2)
)
SELECT device_id, opened_at, cleared_at, count(*) AS readings, max(co2) AS peak_co2
FROM (SELECT *, min(time_) FILTER (co2 > 1500) OVER (PARTITION BY device_id, cleared_at) AS opened_at FROM spells)
WHERE time_ >= opened_at AND co2 >= 800
GROUP BY ALL
