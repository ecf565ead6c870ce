-- The runs of verse numbers missing inside each chapter.
-- uses: placed_verses
SELECT module, book_number, chapter,
    lag(verse, 1, 0) OVER (PARTITION BY module, book_number, chapter ORDER BY verse) + 1
        AS first_missing,
    verse - 1 AS last_missing, verse - first_missing AS missing
FROM placed_verses WHERE verse >= 1 QUALIFY missing > 0
