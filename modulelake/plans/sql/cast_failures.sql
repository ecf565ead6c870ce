-- The values of attached modules that cannot become ints.
-- uses: listed_cells
SELECT module, table_name, column_name, cell AS value, count(*) AS cells
FROM listed_cells JOIN modules_status USING (module, mtype)
WHERE attached AND unreadable GROUP BY ALL
