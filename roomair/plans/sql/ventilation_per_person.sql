WITH decays AS (
    SELECT DISTINCT room_id, device_id, decay_start, air_changes_per_hour
    FROM {{air_change_rates}}
    JOIN devices USING (device_id) JOIN deployments USING (serial_number) JOIN rooms USING (site, room)
    WHERE decay_start BETWEEN start_time AND coalesce(end_time, {{report_time}})
), rates AS (
    SELECT room_id, count(*) AS decays, median(air_changes_per_hour) AS air_changes_per_hour FROM decays GROUP BY ALL
), crowds AS (
    SELECT room_id, median(people::DOUBLE) AS typical_people FROM head_counts WHERE people > 0 GROUP BY ALL
)
SELECT room_id, site, room, coalesce(decays, 0) AS decays, air_changes_per_hour, typical_people,
       CASE WHEN isfinite(volume_m3) AND volume_m3 > 0
            THEN air_changes_per_hour * volume_m3 / 3.6 / typical_people END AS litres_per_second_per_person
FROM rooms LEFT JOIN rates USING (room_id) LEFT JOIN crowds USING (room_id)
