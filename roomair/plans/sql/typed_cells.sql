-- Sheet cells with the day and the number that they spell, if any.
SELECT *,
       CASE WHEN regexp_full_match(value, '\d{1,2}/\d{1,2}/\d{4}')
            THEN timezone('Europe/London', try_strptime(value, '%d/%m/%Y')) END AS midnight,
       CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
            THEN CASE field WHEN 'height' THEN try_cast(trim(value, ' ') AS DECIMAL(4, 2))
                            ELSE try_cast(trim(value, ' ') AS DECIMAL(9, 4)) END END AS number
FROM {{sheet_records}}
