-- The cells of the tables that their module has, null in a column that the table lacks.
-- uses: raw_cells, held_columns
WITH listed AS (
    SELECT raw_cells.* REPLACE (CASE WHEN held.module IS NOT NULL THEN cell END AS cell)
    FROM raw_cells LEFT JOIN held_columns AS held USING (module, table_name, column_name)
    WHERE (raw_cells.module, raw_cells.table_name)
        IN (SELECT (module, table_name) FROM held_columns)
)
SELECT *,
    CASE WHEN is_int AND regexp_full_match(cell, '[[:space:]]*[+-]?[0-9]+(\.[0-9]+)?[[:space:]]*')
        THEN try_cast(round(try_cast(
            regexp_extract(cell, '[+-]?[0-9]+(\.[0-9])?') AS DECIMAL(38, 1))) AS INTEGER)
    END AS number,
    is_int AND cell IS NOT NULL AND number IS NULL AS unreadable
FROM listed
