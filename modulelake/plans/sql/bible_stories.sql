-- The story headings of the valid translations.
-- uses: accepted_rows
SELECT module, abr,
    ints['book_number'] AS book_number,
    ints['chapter'] AS chapter,
    ints['verse'] AS verse,
    ints['order_if_several'] AS order_if_several,
    texts['title'] AS title
FROM accepted_rows WHERE mtype = 'bible' AND table_name = 'stories'
