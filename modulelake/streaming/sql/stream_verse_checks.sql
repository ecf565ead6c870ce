-- The int and key checks of each module's raw verse rows.
WITH parsed AS (
    SELECT module, [book_number, chapter, verse] AS cells, [
        CASE WHEN regexp_full_match(cell, '[[:space:]]*[+-]?[0-9]+(\.[0-9]+)?[[:space:]]*')
            THEN try_cast(round(try_cast(
                regexp_extract(cell, '[+-]?[0-9]+(\.[0-9])?') AS DECIMAL(38, 1))) AS INTEGER)
        END FOR cell IN [book_number, chapter, verse]] AS key
    FROM verse_rows
), keys AS (
    SELECT module, key, count(*) AS copies,
        count(*) FILTER (list_count(key) < list_count(cells)) AS unreadable
    FROM parsed GROUP BY ALL
)
SELECT module, sum(copies)::BIGINT AS row_count, sum(unreadable)::BIGINT AS unreadable_rows,
    count(*) FILTER (copies > 1 AND list_count(key) = 3) AS repeated_keys,
    unreadable_rows = 0 AND repeated_keys = 0 AS sound
FROM keys GROUP BY module
