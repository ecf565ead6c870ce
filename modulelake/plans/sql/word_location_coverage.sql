-- The verse locations that dictionaries cite, with the translations that have them.
-- uses: dictionary_words, placed_verses
WITH cited AS (
    SELECT module, book_number, chapter_number, verse_number, count(*) AS word_rows,
        count(DISTINCT variation) AS variations
    FROM dictionary_words
    WHERE book_number IS NOT NULL AND chapter_number IS NOT NULL AND verse_number IS NOT NULL
    GROUP BY ALL
)
SELECT cited.*, count(DISTINCT known.module) AS translations, min(known.module) AS first_translation
FROM cited LEFT JOIN placed_verses AS known
    ON known.book_number = cited.book_number AND chapter = chapter_number AND verse = verse_number
GROUP BY ALL
