WITH levels AS (
    SELECT site, zone, time_, max(co2) AS level FROM {{placed_readings}} WHERE isfinite(co2) GROUP BY ALL
), marked AS (
    SELECT *, (lag(level) OVER series > 1500
               AND epoch(time_) - epoch(lag(time_) OVER series) <= 600) IS NOT TRUE AS starts
    FROM levels
    WINDOW series AS (PARTITION BY site, zone ORDER BY time_)
    QUALIFY level > 1500
)
SELECT site, zone, min(time_) AS episode_start, max(time_) AS episode_end, count(*) AS instants,
       max(level) AS peak_co2
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY site, zone ORDER BY time_) AS episode FROM marked)
GROUP BY site, zone, episode
