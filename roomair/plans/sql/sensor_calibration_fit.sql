WITH levels AS {{room_levels}},
compared AS (
    SELECT own.device_id, own.level AS x, avg(other.level) AS y
    FROM levels AS own JOIN levels AS other USING (site, room, slot)
    WHERE own.device_id != other.device_id
    GROUP BY site, room, slot, own.device_id, own.level
)
SELECT device_id, count(*) AS slots,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM compared
GROUP BY device_id
HAVING count(*) >= 30
