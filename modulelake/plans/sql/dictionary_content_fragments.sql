-- The text fragments of the accepted dictionaries.
-- uses: accepted_rows
SELECT module, abr,
    texts['id'] AS id,
    texts['fragment'] AS fragment
FROM accepted_rows WHERE mtype = 'dictionary' AND table_name = 'content_fragments'
