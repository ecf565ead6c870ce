-- The entries of the accepted dictionaries.
-- uses: accepted_rows
SELECT module, abr,
    texts['topic'] AS topic,
    texts['definition'] AS definition,
    texts['short_definition'] AS short_definition,
    texts['lexeme'] AS lexeme,
    texts['transliteration'] AS transliteration,
    texts['pronunciation'] AS pronunciation
FROM accepted_rows WHERE mtype = 'dictionary' AND table_name = 'dictionary'
