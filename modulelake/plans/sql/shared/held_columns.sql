-- The catalog, without regard to the case of table and column names.
SELECT DISTINCT module, lower(table_name) AS table_name, lower(column_name) AS column_name
FROM module_columns
