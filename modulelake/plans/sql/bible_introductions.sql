-- The book introductions of the valid translations.
-- uses: accepted_rows
SELECT module, abr,
    ints['book_number'] AS book_number,
    texts['introduction'] AS introduction
FROM accepted_rows WHERE mtype = 'bible' AND table_name = 'introductions'
