WITH levels AS {{room_levels}}
SELECT a.device_id AS device_a, b.device_id AS device_b, count(*) AS slots,
       avg(a.level - b.level) AS mean_difference, avg(abs(a.level - b.level)) AS mean_abs_difference,
       CASE WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level)
            THEN corr(a.level, b.level) END AS correlation
FROM levels AS a JOIN levels AS b USING (site, room, slot)
WHERE a.device_id < b.device_id
GROUP BY 1, 2
HAVING count(*) >= 30
