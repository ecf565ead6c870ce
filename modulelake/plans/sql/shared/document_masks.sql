-- The masks of all entries, split into a host alias and a name.
-- uses: document_entries
SELECT document, fetch_id, version, number, abr, fil, position::INTEGER AS position, mask,
    string_split(mask, '}')[1][2:] AS alias,
    CASE WHEN mask IS NOT NULL THEN coalesce(string_split(mask, '}')[2], '') END AS fname
FROM document_entries, unnest(masks) WITH ORDINALITY AS listed(mask, position)
