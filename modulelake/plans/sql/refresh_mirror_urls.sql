-- The addresses of the stored snapshots and of the first fetch that states each unseen version.
-- uses: fetched_documents, document_addresses
WITH gained AS (
    SELECT first(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id
    FROM fetched_documents
    WHERE NOT is_stored AND own_version IS NOT NULL
        AND own_version NOT IN (SELECT version FROM registry_snapshots)
    GROUP BY own_version
)
SELECT version, abr, fil, url, priority, weight, fname
FROM document_addresses WHERE fetch_id IS NULL OR fetch_id IN (SELECT fetch_id FROM gained)
