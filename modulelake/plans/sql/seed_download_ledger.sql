-- The download ledger, extended by the entries that it lacks.
-- uses: download_manifest
SELECT version, abr, coalesce(downloaded, false) AS downloaded, errors,
    ledger.downloaded IS NULL AS is_new
FROM downloads_status AS ledger FULL JOIN download_manifest USING (version, abr)
