-- The manifest of the documents that load a new version.
-- uses: load_registry, document_entries, document_addresses
WITH lists AS (
    SELECT document, number, list(url ORDER BY attempt) AS urls FROM document_addresses GROUP BY ALL
)
SELECT version, abr, fetch_id, fil, urls
FROM document_entries JOIN load_registry USING (fetch_id) LEFT JOIN lists USING (document, number)
WHERE outcome = 'loaded'
