-- Each story heading with the verses up to the next one.
-- uses: bible_stories, placed_verses
WITH headings AS (
    SELECT module, book_number, chapter, verse,
        first(title ORDER BY order_if_several NULLS LAST, title NULLS LAST) AS title,
        lead([chapter, verse])
            OVER (PARTITION BY module, book_number ORDER BY chapter, verse) AS next
    FROM bible_stories
    WHERE book_number IS NOT NULL AND chapter IS NOT NULL AND verse IS NOT NULL
    GROUP BY module, book_number, chapter, verse
)
SELECT story.module, story.book_number, story.chapter, story.verse, title,
    count(told.verse) AS verses, max(told.chapter) AS end_chapter,
    last(told.verse ORDER BY told.chapter, told.verse) AS end_verse
FROM headings AS story
LEFT JOIN placed_verses AS told
    ON told.module = story.module AND told.book_number = story.book_number
    AND [told.chapter, told.verse] >= [story.chapter, story.verse]
    AND (next IS NULL OR [told.chapter, told.verse] < next)
GROUP BY ALL
