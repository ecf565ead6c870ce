-- One row per stored snapshot and entry, with its addresses in order.
-- uses: document_entries, document_addresses
WITH lists AS (
    SELECT document, number, list(url ORDER BY attempt) AS urls FROM document_addresses GROUP BY ALL
)
SELECT version, abr, aln, reg, des, lds, inf, fil, upd, cmt, def, siz, hid, urls
FROM document_entries LEFT JOIN lists USING (document, number)
WHERE fetch_id IS NULL
