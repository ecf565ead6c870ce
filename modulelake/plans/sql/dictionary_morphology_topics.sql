-- The links from grammar codes to topics of the accepted dictionaries.
-- uses: accepted_rows
SELECT module, abr,
    texts['indication'] AS indication,
    texts['topic'] AS topic
FROM accepted_rows WHERE mtype = 'dictionary' AND table_name = 'morphology_topics'
