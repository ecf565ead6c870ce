-- The consolidated verses whose book, chapter and verse are known.
-- uses: bible_verses
SELECT * FROM bible_verses
WHERE book_number IS NOT NULL AND chapter IS NOT NULL AND verse IS NOT NULL
