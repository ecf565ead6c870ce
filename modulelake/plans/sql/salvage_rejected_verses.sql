-- The verses of rejected translations whose ints are readable and whose copies agree.
-- uses: module_verdicts, held_columns, listed_rows
WITH complete AS (
    SELECT module FROM held_columns
    WHERE table_name = 'verses' AND column_name IN ('book_number', 'chapter', 'verse', 'text')
    GROUP BY module HAVING count(DISTINCT column_name) = 4
), readable AS (
    SELECT module, abr, ints['book_number'] AS book_number, ints['chapter'] AS chapter,
        ints['verse'] AS verse, texts['text'] AS text,
        CASE WHEN key IS NULL THEN row_number() OVER () END AS alone
    FROM listed_rows JOIN module_verdicts USING (module, mtype) JOIN complete USING (module)
    WHERE mtype = 'bible' AND table_name = 'verses' AND NOT valid
        AND list_bool_and([texts[name] IS NULL OR ints[name] IS NOT NULL
            FOR name IN ['book_number', 'chapter', 'verse']])
)
SELECT module, abr, book_number, chapter, verse, any_value(text) AS text, count(*) AS copies
FROM readable
GROUP BY module, abr, book_number, chapter, verse, alone
HAVING count(DISTINCT [text]) = 1
