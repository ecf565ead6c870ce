-- The raw verses of the translations that are not denylisted.
-- uses: listed_rows, named_modules
SELECT module, abr, texts['book_number'] AS book_number, texts['chapter'] AS chapter,
    texts['verse'] AS verse, texts['text'] AS text
FROM listed_rows JOIN named_modules USING (module, mtype) WHERE table_name = 'verses'
