-- Each grammar code link with its meanings and its entry.
-- uses: dictionary_morphology_topics, dictionary_morphology_indications, dictionary_entries
SELECT module, indication, topic,
    coalesce(list(DISTINCT meaning ORDER BY meaning) FILTER (meaning IS NOT NULL), []) AS meanings,
    entry.abr IS NOT NULL AS has_entry, definition
FROM dictionary_morphology_topics
LEFT JOIN dictionary_morphology_indications USING (module, indication)
LEFT JOIN dictionary_entries AS entry USING (module, topic)
WHERE indication IS NOT NULL AND topic IS NOT NULL
GROUP BY ALL
