-- The data rows of every sheet export as deployments, valid or not.
SELECT export_id,
       max(value) FILTER (field = 'serial_number') AS serial_number,
       max(midnight) FILTER (field = 'start_date') AS start_time,
       max(midnight) FILTER (field = 'end_date') AS end_time,
       max(value) FILTER (field = 'name') AS verbose_name,
       max(value) FILTER (field = 'city') AS city,
       max(value) FILTER (field = 'site') AS site,
       max(value) FILTER (field = 'area') AS area,
       max(value) FILTER (field = 'floor') AS floor,
       max(value) FILTER (field = 'room') AS room,
       max(value) FILTER (field = 'zone') AS zone,
       max(value) FILTER (field = 'description') AS description,
       (max(number) FILTER (field = 'height'))::DECIMAL(4, 2) AS height,
       max(value) FILTER (field = 'comments') AS comments,
       max(value) FILTER (field = 'person') AS person,
       CASE WHEN bool_or(field = 'co2_baseline') THEN max(number) FILTER (field = 'co2_baseline')
            ELSE 0 END::DECIMAL(9, 4) AS co2_baseline
FROM {{typed_cells}}
GROUP BY export_id, row_no
