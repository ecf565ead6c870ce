-- The chapters that a translation ends at another verse than most do.
-- uses: placed_verses
WITH lengths AS (
    SELECT module, book_number, chapter, max(verse) AS last_verse FROM placed_verses GROUP BY ALL
), votes AS (
    SELECT *, count(*) OVER (PARTITION BY book_number, chapter, last_verse) AS votes FROM lengths
)
SELECT module, book_number, chapter, last_verse,
    first(last_verse ORDER BY votes DESC, last_verse) OVER chapters AS usual_last_verse,
    max(votes) OVER chapters AS usual_modules, count(*) OVER chapters AS modules
FROM votes WINDOW chapters AS (PARTITION BY book_number, chapter)
QUALIFY last_verse <> usual_last_verse
