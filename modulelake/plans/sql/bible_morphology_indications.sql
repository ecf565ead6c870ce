-- The grammar codes of the valid translations.
-- uses: accepted_rows
SELECT module, abr,
    texts['indication'] AS indication,
    texts['applicable_to'] AS applicable_to,
    texts['language'] AS language,
    texts['meaning'] AS meaning
FROM accepted_rows WHERE mtype = 'bible' AND table_name = 'morphology_indications'
