-- Findings by type, table and kind, with subtotals.
-- uses: validation_findings
WITH spread AS (
    SELECT *, count(DISTINCT table_name) OVER own AS tables,
        count(DISTINCT (table_name, kind)) OVER own AS kinds
    FROM validation_findings WINDOW own AS (PARTITION BY module)
)
SELECT coalesce(mtype, '(all)') AS mtype, coalesce(table_name, '(all)') AS table_name,
    coalesce(kind, '(all)') AS kind, count(*) AS findings, count(DISTINCT module) AS modules,
    CASE WHEN grouping(kind) = 0 THEN count(DISTINCT module) FILTER (kinds = 1)
        WHEN grouping(table_name) = 0 THEN count(DISTINCT module) FILTER (tables = 1)
        ELSE count(DISTINCT module)
    END AS only_here
FROM spread GROUP BY ROLLUP (mtype, table_name, kind)
