-- One row per headword, pointing at its longest definition.
-- uses: dictionary_entries
WITH headed AS (
    SELECT lower(trim(topic, ' ')) AS headword, module, topic,
        coalesce(length(definition), 0)::INTEGER AS size
    FROM dictionary_entries
)
SELECT headword, count(*) AS entries, count(DISTINCT module) AS dictionaries,
    count(DISTINCT topic) AS spellings,
    first(module ORDER BY size DESC, module, topic) AS best_module,
    first(topic ORDER BY size DESC, module, topic) AS best_topic, max(size) AS best_length
FROM headed WHERE headword <> '' GROUP BY headword
