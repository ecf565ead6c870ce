-- The stored documents, with a null fetch_id, and the fetched ones.
-- uses: fetched_documents
SELECT 'stored ' || version AS document, NULL AS fetch_id, version, doc FROM registry_snapshots
UNION ALL
SELECT 'fetched ' || fetch_id, fetch_id, own_version, doc FROM fetched_documents WHERE doc NOT NULL
