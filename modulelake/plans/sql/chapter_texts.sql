-- One text per translation and chapter.
-- uses: placed_verses
SELECT module, book_number, chapter, count(*) AS verses, min(verse) AS first_verse,
    max(verse) AS last_verse,
    string_agg(verse || ' ' || coalesce(text, ''), E'\n' ORDER BY verse) AS body
FROM placed_verses GROUP BY ALL
