-- What becomes of each fetched document.
-- uses: fetched_documents
WITH tried AS (
    SELECT *, CASE
        WHEN is_stored OR bool_or(problem IS NULL) OVER earlier THEN 'already_loaded'
        ELSE coalesce(problem, 'loaded') END AS outcome
    FROM fetched_documents
    WINDOW earlier AS (PARTITION BY requested_version ORDER BY fetched_at, fetch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT fetch_id, requested_version, outcome, CASE outcome WHEN 'loaded' THEN entries END AS entries
FROM tried
