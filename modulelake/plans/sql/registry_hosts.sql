-- The hosts of the stored snapshots.
-- uses: document_hosts
SELECT version, position, alias, path, priority, weight FROM document_hosts WHERE fetch_id IS NULL
