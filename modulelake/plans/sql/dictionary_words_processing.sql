-- The word replacement rules of the accepted dictionaries.
-- uses: accepted_rows
SELECT module, abr,
    texts['type'] AS type,
    texts['input'] AS input,
    texts['output'] AS output
FROM accepted_rows WHERE mtype = 'dictionary' AND table_name = 'words_processing'
