-- Each entry's addresses as one string of quoted items.
-- uses: document_addresses
SELECT version, abr, string_agg(format('"{}^{}"', fil, url), ' ' ORDER BY attempt) AS fetch_list,
    count(*)::INTEGER AS item_count
FROM document_addresses
WHERE fetch_id IS NULL AND fil IS NOT NULL AND url IS NOT NULL
GROUP BY ALL
