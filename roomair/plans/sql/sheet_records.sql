WITH headers AS (
    SELECT export_id, max(position) AS position,
           regexp_replace(
               replace(replace(lower(regexp_replace(coalesce(header, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
                               'ß', 'ss'), ' ', '_'),
               '[^\pL\pN_]', '', 'g'
           ) AS field
    FROM (
        SELECT export_id, unnest(grid[1]) AS header, generate_subscripts(grid[1], 1) AS position
        FROM deployment_sheets
    )
    GROUP BY ALL
), data_rows AS (
    SELECT export_id, unnest(grid[2:]) AS cells, generate_subscripts(grid[2:], 1) AS row_no FROM deployment_sheets
)
SELECT export_id, row_no::INT AS row_no, field, cells[position] AS value
FROM data_rows JOIN headers USING (export_id)
