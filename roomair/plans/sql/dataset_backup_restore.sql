WITH sizes (table_name, row_count, value_counts) AS (
    SELECT 'raw_samples', count(*), [UNPACK(count(COLUMNS(*)))] FROM raw_samples
    UNION ALL SELECT 'clean_readings', count(*), [UNPACK(count(COLUMNS(*)))] FROM clean_readings
    UNION ALL SELECT 'devices', count(*), [UNPACK(count(COLUMNS(*)))] FROM devices
    UNION ALL SELECT 'deployments', count(*), [UNPACK(count(COLUMNS(*)))] FROM deployments
), texts AS (
    SELECT table_name, sum(length(value)) AS text_chars FROM {{stored_texts}} GROUP BY ALL
)
SELECT table_name, row_count, (row_count * len(value_counts) - list_sum(value_counts))::BIGINT AS null_cells,
       coalesce(text_chars, 0)::BIGINT AS text_chars, 0::BIGINT AS differing_rows
FROM sizes LEFT JOIN texts USING (table_name)
