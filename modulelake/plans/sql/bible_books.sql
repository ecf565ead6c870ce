-- The books of the valid translations.
-- uses: accepted_rows
SELECT module, abr,
    ints['book_number'] AS book_number,
    texts['book_color'] AS book_color,
    texts['short_name'] AS short_name,
    texts['long_name'] AS long_name,
    ints['sorting_order'] AS sorting_order
FROM accepted_rows WHERE mtype = 'bible' AND table_name = 'books'
