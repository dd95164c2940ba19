WITH zones AS (
    SELECT city, site, zone, count(*) AS readings, count(*) FILTER (co2 > 1500) AS high_readings,
           high_readings / readings AS high_share
    FROM {{placed_readings}}
    WHERE isfinite(co2)
    GROUP BY city, site, zone
    HAVING count(*) >= 30
)
SELECT *, (row_number() OVER (PARTITION BY city ORDER BY high_share DESC, readings DESC, site, zone))::INT AS position
FROM zones
QUALIFY position <= 5
