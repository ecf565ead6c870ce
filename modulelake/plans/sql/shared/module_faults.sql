-- Every fault of every module, taken as the type that the ledger or its name gives it.
-- uses: layout_columns, held_columns, listed_cells, listed_rows, named_modules
WITH typed AS (
    SELECT module, mtype FROM modules_status UNION SELECT module, mtype FROM named_modules
), expected AS (
    SELECT *, (module, table_name) IN (SELECT (module, table_name) FROM held_columns) AS has_table
    FROM typed JOIN layout_columns USING (mtype)
), repeats AS (
    SELECT module, mtype, table_name, key, key_text
    FROM listed_rows WHERE key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT DISTINCT module, mtype, table_name, 'missing_table' AS kind, table_name AS detail,
    1::BIGINT AS occurrences, 0 AS precedence
FROM expected WHERE table_required AND NOT has_table
UNION ALL
SELECT module, mtype, table_name, 'missing_column', column_name, 1, 100 + column_position
FROM expected ANTI JOIN held_columns USING (module, table_name, column_name)
WHERE required AND has_table
UNION ALL
SELECT module, mtype, table_name, 'bad_cast', column_name, count(*), 200 + column_position
FROM listed_cells WHERE unreadable GROUP BY ALL
UNION ALL
SELECT module, mtype, table_name, 'duplicate_key', first(key_text ORDER BY key), count(*), 300
FROM repeats GROUP BY module, mtype, table_name
