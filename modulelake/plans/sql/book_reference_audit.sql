-- The books on which a translation's book list, flags and verses disagree.
-- uses: bible_books, bible_books_all, bible_verses
WITH counted AS (
    SELECT module, book_number, count(*) AS verses FROM bible_verses GROUP BY ALL
), books AS (
    SELECT module, book_number, coalesce(verses, 0) AS verses, is_present,
        bible_books.abr IS NOT NULL AS listed
    FROM counted
    FULL JOIN bible_books USING (module, book_number)
    FULL JOIN bible_books_all USING (module, book_number)
    WHERE book_number IS NOT NULL
)
SELECT module, book_number, 'verses_without_book' AS problem, verses
FROM books WHERE verses > 0 AND NOT listed
UNION ALL
SELECT module, book_number, 'book_without_verses', verses FROM books WHERE verses = 0 AND listed
UNION ALL
SELECT module, book_number, 'wrong_flag', verses
FROM books WHERE (is_present = 0 AND verses > 0) OR (is_present <> 0 AND verses = 0)
