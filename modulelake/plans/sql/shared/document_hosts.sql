-- The hosts of all documents.
-- uses: all_documents
SELECT document, fetch_id, version, position::INTEGER AS position, host ->> 'alias' AS alias,
    host ->> 'path' AS path, host ->> 'priority' AS priority, host ->> 'weight' AS weight
FROM all_documents, unnest(doc -> '$.hosts[*]') WITH ORDINALITY AS hosts(host, position)
