-- The escaped addresses of the entries that are not downloaded, in order.
-- uses: document_entries, document_addresses
SELECT entry.version, entry.abr, coalesce(attempt, 0)::INTEGER AS attempt, entry.fil,
    replace(replace(url, ' ', '%20'), '◇', '%E2%97%87') AS url
FROM document_entries AS entry
JOIN downloads_status USING (version, abr)
LEFT JOIN document_addresses USING (document, number)
WHERE entry.fetch_id IS NULL AND NOT downloaded
