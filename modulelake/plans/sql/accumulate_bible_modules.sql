-- The six translation tables, published in turn until one repeats a key.
-- uses: held_columns, listed_rows, module_verdicts, unique_key_violations
WITH valid AS (
    SELECT module, mtype FROM module_verdicts WHERE valid AND mtype = 'bible'
), counted AS (
    SELECT name AS table_name, position::INTEGER AS position,
        (SELECT count(DISTINCT module) FROM held_columns AS held JOIN valid USING (module)
            WHERE held.table_name = name) AS modules,
        (SELECT count(*) FROM listed_rows AS listed JOIN valid USING (module, mtype)
            WHERE listed.table_name = name) AS row_count,
        (SELECT count(*) FROM unique_key_violations AS violation
            WHERE violation.table_name = name) AS repeated_keys
    FROM unnest(['info', 'books', 'books_all', 'verses', 'stories', 'morphology_indications'])
        WITH ORDINALITY AS turns(name, position)
)
SELECT *,
    CASE WHEN sum(repeated_keys) OVER (ORDER BY position) > repeated_keys THEN 'skipped'
        WHEN repeated_keys > 0 THEN 'refused' ELSE 'published'
    END AS status
FROM counted
