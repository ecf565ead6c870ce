-- Each word of each valid translation, with its counts, its first verse and its dictionaries.
-- uses: placed_verses, topic_index
WITH words AS (
    SELECT module, (book_number, chapter, verse) AS place, lower(unnest(regexp_extract_all(
        regexp_replace(text, '<[^<>]*>|&#?[0-9A-Za-z]+;', ' ', 'g'), '[\pL\pM\p{Nd}]+'))) AS word
    FROM placed_verses
), counted AS (
    SELECT module, word, count(*) AS occurrences, count(DISTINCT place) AS verses,
        min(place) AS place
    FROM words GROUP BY ALL
)
SELECT module, word, occurrences, verses, place[1] AS first_book, place[2] AS first_chapter,
    place[3] AS first_verse, coalesce(dictionaries, 0) AS dictionaries
FROM counted LEFT JOIN topic_index ON headword = word
