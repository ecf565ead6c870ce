-- The size of each of the fifteen tables, and whether its key lets it be published.
-- uses: layout_columns, held_columns, listed_rows, faultless_modules
WITH holders AS (
    SELECT mtype, table_name, count(DISTINCT module) AS modules
    FROM held_columns JOIN faultless_modules USING (module) GROUP BY ALL
), gathered AS (
    SELECT mtype, table_name, count(*) AS row_count,
        count(key) = count(DISTINCT (abr, key)) FILTER (key IS NOT NULL) AS published
    FROM listed_rows JOIN faultless_modules USING (module, mtype) GROUP BY ALL
)
SELECT mtype, table_name, coalesce(modules, 0) AS modules, coalesce(row_count, 0) AS row_count,
    coalesce(published, true) AS published
FROM (SELECT DISTINCT mtype, table_name FROM layout_columns)
LEFT JOIN holders USING (mtype, table_name)
LEFT JOIN gathered USING (mtype, table_name)
