-- Each fetch with its document, null unless it is a JSON object, and its problem.
WITH stripped AS (
    SELECT *, regexp_replace(body, '^\x{FEFF}', '') AS text FROM registry_fetches
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM stripped
), described AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.version') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(doc ->> '$.version' AS BIGINT) END AS own_version,
        coalesce(json_array_length(doc, '$.downloads'), 0)::BIGINT AS entries
    FROM parsed
)
SELECT fetch_id, requested_version, fetched_at, doc, own_version, entries,
    requested_version IN (SELECT version FROM registry_snapshots) AS is_stored,
    CASE WHEN doc IS NULL THEN 'bad_json'
        WHEN own_version IS DISTINCT FROM requested_version THEN 'wrong_version'
        WHEN list_unique(doc ->> '$.downloads[*].abr') < entries THEN 'bad_key'
    END AS problem
FROM described
