-- A fresh verdict for every attached translation and dictionary.
-- uses: layout_columns, module_faults
WITH first_faults AS (
    SELECT module, mtype, table_name, table_position, arg_min(
        CASE kind WHEN 'duplicate_key' THEN 'Not unique ' || table_name ELSE kind END
        || ': ' || detail, precedence) AS message
    FROM module_faults JOIN layout_columns USING (mtype, table_name)
    WHERE kind <> 'duplicate_key' OR mtype = 'dictionary'
        OR table_name IN ('info', 'books', 'books_all', 'verses')
    GROUP BY ALL
), errors AS (
    SELECT module, mtype, string_agg(
        E'\n----- ' || table_name || E' ------\n' || message, '' ORDER BY table_position) AS error
    FROM first_faults GROUP BY ALL
)
SELECT module, abr, mtype, error IS NULL AS valid, error AS validation_error
FROM modules_status LEFT JOIN errors USING (module, mtype)
WHERE attached AND mtype IN ('bible', 'dictionary')
