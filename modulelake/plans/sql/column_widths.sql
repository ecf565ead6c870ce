-- The longest value of each text column and tag of the fifteen consolidated tables.
-- uses: layout_columns, listed_cells, faultless_modules
WITH gathered AS (
    SELECT * FROM listed_cells JOIN faultless_modules USING (module, mtype)
), texts AS (
    SELECT mtype, table_name, column_name, cell FROM gathered WHERE NOT is_int
    UNION ALL SELECT mtype, table_name, 'module', module FROM gathered WHERE column_position = 1
    UNION ALL SELECT mtype, table_name, 'abr', abr FROM gathered WHERE column_position = 1
    UNION ALL SELECT mtype, table_name, column_name, NULL FROM layout_columns WHERE NOT is_int
    UNION ALL SELECT mtype, table_name, unnest(['module', 'abr']), NULL FROM layout_columns
)
SELECT mtype, table_name, column_name, count(cell) AS filled,
    greatest(max(length(cell)), 1)::INTEGER AS width
FROM texts GROUP BY ALL
