WITH latest AS (
    SELECT DISTINCT ON (device_id) device_id, time_ AS last_reading, co2 AS last_co2
    FROM clean_readings
    WHERE time_ <= {{report_time}}
    ORDER BY time_ DESC
), active AS (
    SELECT serial_number, count(*) AS placements
    FROM deployments
    WHERE start_time <= {{report_time}} AND (end_time IS NULL OR end_time >= {{report_time}})
    GROUP BY ALL
)
SELECT device_id, serial_number, parsed ->> '$.product.slug' AS product_slug,
       parsed ->> 'softwareVersion' AS software_version, try_cast(parsed ->> 'online' AS BOOLEAN) AS online,
       coalesce(placements, 0) AS active_placements, last_reading, last_co2,
       CASE WHEN active_placements = 0 THEN 'unplaced'
            WHEN last_reading >= {{report_time}} - INTERVAL 24 HOUR THEN 'reporting'
            ELSE 'silent' END AS status
FROM (SELECT *, try_cast(object AS JSON) AS parsed FROM devices)
LEFT JOIN latest USING (device_id)
LEFT JOIN active USING (serial_number)
