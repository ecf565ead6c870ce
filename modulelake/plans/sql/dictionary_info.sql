-- The metadata of the accepted dictionaries.
-- uses: accepted_rows
SELECT module, abr,
    texts['name'] AS name,
    texts['value'] AS value
FROM accepted_rows WHERE mtype = 'dictionary' AND table_name = 'info'
