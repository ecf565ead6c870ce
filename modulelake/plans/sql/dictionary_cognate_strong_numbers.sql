-- The cognate groups of the accepted dictionaries.
-- uses: accepted_rows
SELECT module, abr,
    ints['group_id'] AS group_id,
    texts['strong_number'] AS strong_number
FROM accepted_rows WHERE mtype = 'dictionary' AND table_name = 'cognate_strong_numbers'
