-- The listed rows: raw texts and ints by column, and the key unless it holds a null.
-- uses: listed_cells
WITH parts AS (
    SELECT *, CASE WHEN is_int THEN number::VARCHAR ELSE cell END AS part FROM listed_cells
)
SELECT module, mtype, table_name,
    map_from_entries(list((column_name, cell))) AS texts,
    map_from_entries(list((column_name, number))) AS ints,
    CASE WHEN bool_and(part IS NOT NULL) FILTER (key_position > 0)
        THEN list((coalesce(number, 0), part) ORDER BY key_position) FILTER (key_position > 0)
    END AS key,
    string_agg(part, ' ' ORDER BY key_position) FILTER (key_position > 0) AS key_text,
    coalesce(list(cell ORDER BY column_position) FILTER (key_position IS NULL), []) AS rest
FROM parts
GROUP BY row_id, module, mtype, table_name
