WITH RECURSIVE pairs AS MATERIALIZED {{colocated_sensor_agreement}},
links AS MATERIALIZED (
    SELECT unnest([device_a, device_b]) AS device_id, unnest([device_b, device_a]) AS neighbour,
           unnest([mean_difference, -mean_difference]) AS difference, slots
    FROM pairs
), offsets (step, device_id, co2_offset) AS (
    SELECT DISTINCT 0, device_id, 0::DOUBLE FROM links
    UNION ALL
    SELECT own.step + 1, own.device_id,
           (own.co2_offset + sum(slots * (other.co2_offset + difference)) / sum(slots)) / 2
    FROM offsets AS own
    JOIN links USING (device_id)
    JOIN offsets AS other ON other.device_id = neighbour
    WHERE own.step < 10
    GROUP BY own.step, own.device_id, own.co2_offset
)
SELECT device_id, count(*) AS neighbours, sum(slots)::BIGINT AS slots, co2_offset
FROM links JOIN offsets USING (device_id)
WHERE step = 10
GROUP BY ALL
