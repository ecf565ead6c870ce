-- The word variations of the accepted dictionaries.
-- uses: accepted_rows
SELECT module, abr,
    texts['variation'] AS variation,
    texts['standard_form'] AS standard_form,
    ints['book_number'] AS book_number,
    ints['chapter_number'] AS chapter_number,
    ints['verse_number'] AS verse_number
FROM accepted_rows WHERE mtype = 'dictionary' AND table_name = 'words'
