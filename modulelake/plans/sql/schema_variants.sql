-- The column sets under which each table of the attached modules occurs.
-- uses: held_columns
WITH shapes AS (
    SELECT mtype, table_name, module, string_agg(column_name, ',' ORDER BY column_name) AS shape
    FROM held_columns JOIN modules_status USING (module) WHERE attached GROUP BY ALL
)
SELECT mtype, table_name, shape, count(*) AS modules,
    count(*) / sum(count(*)) OVER (PARTITION BY mtype, table_name) AS share,
    min(module) AS example_module
FROM shapes GROUP BY mtype, table_name, shape
