-- The grammar codes of the accepted dictionaries.
-- uses: accepted_rows
SELECT module, abr,
    texts['indication'] AS indication,
    texts['applicable_to'] AS applicable_to,
    texts['meaning'] AS meaning
FROM accepted_rows WHERE mtype = 'dictionary' AND table_name = 'morphology_indications'
