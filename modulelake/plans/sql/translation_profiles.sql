-- Each valid translation with its metadata and the size of its content.
-- uses: module_verdicts, bible_info, bible_verses
SELECT module, verdict.abr,
    (SELECT value FROM bible_info AS info WHERE info.module = verdict.module
        AND name = 'description') AS description,
    (SELECT value FROM bible_info AS info WHERE info.module = verdict.module
        AND name = 'language') AS language,
    count(DISTINCT book_number) AS books,
    count(DISTINCT book_number || ':' || chapter) AS chapters,
    count(bible_verses.module) AS verses,
    count(bible_verses.module) - count(nullif(text, '')) AS blank_verses,
    coalesce(sum(length(text)), 0)::BIGINT AS characters
FROM module_verdicts AS verdict LEFT JOIN bible_verses USING (module)
WHERE valid AND mtype = 'bible' GROUP BY verdict.module, verdict.abr
