-- The entries of all documents, with their masks.
-- uses: all_documents
SELECT document, fetch_id, version, number, entry ->> 'abr' AS abr, entry ->> 'aln' AS aln,
    entry ->> 'reg' AS reg, entry ->> 'des' AS des, (entry -> 'lds')::VARCHAR AS lds,
    entry ->> 'inf' AS inf, entry ->> 'fil' AS fil, entry ->> 'upd' AS upd, entry ->> 'cmt' AS cmt,
    CASE entry ->> 'def' WHEN 'true' THEN true WHEN 'false' THEN false END AS def,
    entry ->> 'siz' AS siz,
    CASE entry ->> 'hid' WHEN 'true' THEN true WHEN 'false' THEN false END AS hid,
    CASE json_type(entry, '$.url') WHEN 'VARCHAR' THEN [entry ->> 'url'] ELSE entry ->> '$.url[*]'
    END AS masks
FROM all_documents, unnest(doc -> '$.downloads[*]') WITH ORDINALITY AS entries(entry, number)
