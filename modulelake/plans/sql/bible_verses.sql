-- The verses of the valid translations.
-- uses: accepted_rows
SELECT module, abr,
    ints['book_number'] AS book_number,
    ints['chapter'] AS chapter,
    ints['verse'] AS verse,
    texts['text'] AS text
FROM accepted_rows WHERE mtype = 'bible' AND table_name = 'verses'
