-- The denylist beside the modules that really are faulty.
-- uses: validation_findings
WITH judged AS (
    SELECT module, (SELECT count(*) FROM denylist WHERE denylist.module = named.module) AS listings,
        CASE WHEN module NOT IN (SELECT module FROM denylist) THEN 'missing'
            WHEN module IN (SELECT module FROM validation_findings) THEN 'needed'
            WHEN module IN (SELECT module FROM modules_status WHERE attached) THEN 'needless'
            ELSE 'unknown'
        END AS verdict
    FROM (SELECT module FROM denylist UNION SELECT module FROM validation_findings) AS named
)
SELECT *, (
    SELECT min(ledger.module) FROM modules_status AS ledger
    WHERE verdict = 'unknown' AND attached
        AND lower(trim(ledger.module, ' ')) = lower(trim(judged.module, ' '))) AS near_match
FROM judged
