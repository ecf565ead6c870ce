-- The lexicon numbers that chains of cognate groups connect.
-- uses: dictionary_cognate_strong_numbers
WITH RECURSIVE members AS (
    SELECT *, min(strong_number) OVER (PARTITION BY module, group_id) AS leader
    FROM dictionary_cognate_strong_numbers WHERE group_id IS NOT NULL AND strong_number IS NOT NULL
), links(strong_number, neighbour) AS (
    SELECT strong_number, leader FROM members UNION SELECT leader, strong_number FROM members
), labels(strong_number, family) USING KEY (strong_number) AS (
    SELECT DISTINCT strong_number, strong_number FROM members
    UNION ALL
    SELECT neighbour, min(changed.family)
    FROM labels AS changed
    JOIN links USING (strong_number)
    JOIN recurring.labels AS held ON held.strong_number = neighbour
    WHERE changed.family < held.family GROUP BY neighbour
), spread AS (
    SELECT strong_number, count(DISTINCT module) AS dictionaries FROM members GROUP BY ALL
)
SELECT strong_number, family, count(*) OVER (PARTITION BY family) AS family_size, dictionaries
FROM labels JOIN spread USING (strong_number)
