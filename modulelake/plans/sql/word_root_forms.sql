-- Each variation followed, a step at a time, to its root or into a cycle.
-- uses: dictionary_words
WITH RECURSIVE forms AS (
    SELECT module, variation AS word, min(standard_form) FILTER (standard_form <> variation) AS next
    FROM dictionary_words WHERE variation IS NOT NULL AND standard_form IS NOT NULL GROUP BY ALL
), walks(module, variation, word, passed) AS (
    SELECT module, word, word, []::VARCHAR[] FROM forms
    UNION ALL
    SELECT module, variation, next, list_append(passed, word)
    FROM walks JOIN forms USING (module, word)
    WHERE next IS NOT NULL AND NOT list_contains(passed, word)
), ends AS (
    SELECT *, list_contains(passed, word) AS cyclic FROM walks
    QUALIFY row_number() OVER (PARTITION BY module, variation ORDER BY len(passed) DESC) = 1
)
SELECT module, variation, CASE WHEN NOT cyclic THEN word END AS root,
    CASE WHEN NOT cyclic THEN len(passed)::INTEGER END AS hops, cyclic
FROM ends
