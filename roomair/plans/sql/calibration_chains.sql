WITH RECURSIVE stays AS (
    SELECT device_id, site, room, start_time, coalesce(end_time, {{report_time}}) AS end_time
    FROM deployments JOIN devices USING (serial_number)
    WHERE site != '' AND room != ''
), neighbours AS MATERIALIZED (
    SELECT DISTINCT a.device_id, b.device_id AS neighbour
    FROM stays AS a JOIN stays AS b USING (site, room)
    WHERE greatest(a.start_time, b.start_time) < least(a.end_time, b.end_time)
), chains (device_id, hops, reference_id) USING KEY (device_id) AS (
    SELECT device_id, 0, device_id
    FROM devices
    WHERE list_contains(try_cast(object AS JSON) ->> '$.tags[*]', 'reference')
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(reference_id)
    FROM chains JOIN neighbours USING (device_id)
    WHERE neighbour NOT IN (SELECT device_id FROM recurring.chains)
    GROUP BY neighbour
)
SELECT device_id, hops, reference_id FROM devices LEFT JOIN chains USING (device_id)
