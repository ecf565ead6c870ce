-- The metadata of the valid translations.
-- uses: accepted_rows
SELECT module, abr,
    texts['name'] AS name,
    texts['value'] AS value
FROM accepted_rows WHERE mtype = 'bible' AND table_name = 'info'
