-- Each verse beside that of the fullest translation in its language.
-- uses: bible_info, placed_verses
WITH spoken AS (
    SELECT placed_verses.*, lower(trim(value, ' ')) AS language
    FROM placed_verses JOIN bible_info USING (module)
    WHERE name = 'language' AND trim(value, ' ') <> ''
), bases AS (
    SELECT language, module AS base_module FROM spoken GROUP BY language, module
    QUALIFY row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, module) = 1
)
SELECT own.module, own.book_number, own.chapter, own.verse, language, own.text, base_module,
    base.module IS NOT NULL AS in_base, base.text AS base_text
FROM spoken AS own
JOIN bases USING (language)
LEFT JOIN placed_verses AS base ON base.module = base_module
    AND base.book_number = own.book_number AND base.chapter = own.chapter AND base.verse = own.verse
WHERE own.module <> base_module
