-- Which expected columns each attached module has, in the expected tables that it has.
-- uses: layout_columns, held_columns
WITH declared AS (
    SELECT module, lower(table_name) AS table_name, lower(column_name) AS column_name,
        min(ordinal) AS ordinal, first(declared_type ORDER BY ordinal) AS declared_type
    FROM module_columns GROUP BY ALL
)
SELECT module, mtype, table_name, column_name, required, ordinal IS NOT NULL AS present,
    ordinal, declared_type
FROM modules_status
JOIN layout_columns USING (mtype)
SEMI JOIN held_columns USING (module, table_name)
LEFT JOIN declared USING (module, table_name, column_name)
WHERE attached
