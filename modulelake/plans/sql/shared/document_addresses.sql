-- The addresses of all entries, numbered in the order in which they are tried.
-- uses: document_masks, document_hosts
SELECT document, masks.fetch_id, masks.version, number, abr, fil, alias, priority, weight, fname,
    replace(path, '%s', fname) AS url,
    row_number() OVER (
        PARTITION BY document, number
        ORDER BY priority NULLS LAST, weight DESC NULLS FIRST, url NULLS LAST) AS attempt
FROM document_masks AS masks JOIN document_hosts USING (document, alias)
