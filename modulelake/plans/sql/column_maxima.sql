-- The extremes of every expected column that an attached module has.
-- uses: layout_columns, held_columns, listed_cells
SELECT module, table_name, column_name, count(row_id) AS row_count,
    count(row_id) - count(cell) AS null_cells,
    count(*) FILTER (listed_cells.unreadable) AS unreadable,
    max(number) AS max_int, max(cell) FILTER (NOT listed_cells.is_int) AS max_text
FROM modules_status
JOIN layout_columns USING (mtype)
JOIN held_columns USING (module, table_name, column_name)
LEFT JOIN listed_cells USING (module, mtype, table_name, column_name)
WHERE attached GROUP BY module, table_name, column_name
