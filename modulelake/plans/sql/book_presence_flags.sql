-- The full book lists, with the presence flag as a boolean.
-- uses: listed_rows, named_modules
WITH flags AS (
    SELECT module, ints['book_number'] AS book_number,
        lower(regexp_replace(texts['is_present'], '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS flag
    FROM listed_rows JOIN named_modules USING (module, mtype) WHERE table_name = 'books_all'
)
SELECT module, book_number,
    CASE WHEN flag = '' THEN NULL
        WHEN flag IN ('1', 'on') OR prefix('true', flag) OR prefix('yes', flag) THEN true
        WHEN flag IN ('0', 'of', 'off') OR prefix('false', flag) OR prefix('no', flag) THEN false
    END AS is_present,
    flag IS NOT NULL AND is_present IS NULL AS bad_flag
FROM flags
