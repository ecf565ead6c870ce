-- Every mask of the stored snapshots, with the number of hosts that it matches.
-- uses: document_entries, document_masks, document_hosts
SELECT entry.version, entry.abr, coalesce(position, 0) AS position, entry.fil, mask, alias, fname,
    (SELECT count(*) FROM document_hosts AS host
        WHERE host.document = entry.document AND host.alias = masks.alias)::INTEGER AS hosts
FROM document_entries AS entry LEFT JOIN document_masks AS masks USING (document, number)
WHERE entry.fetch_id IS NULL
