-- Every layout cell of the four row tables.
-- uses: layout_columns
WITH stacked AS (
    SELECT 'bible' AS mtype, 'verses' AS table_name, * FROM verse_rows
    UNION ALL BY NAME SELECT 'bible' AS mtype, * FROM bible_rows
    UNION ALL BY NAME SELECT 'dictionary' AS mtype, 'dictionary' AS table_name, * FROM entry_rows
    UNION ALL BY NAME SELECT 'dictionary' AS mtype, * FROM dictionary_rows
), numbered AS (
    SELECT row_number() OVER () AS row_id, * REPLACE (lower(table_name) AS table_name) FROM stacked
), cells AS (
    FROM numbered UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, module, mtype, table_name))))
)
SELECT * FROM cells JOIN layout_columns USING (mtype, table_name, column_name)
