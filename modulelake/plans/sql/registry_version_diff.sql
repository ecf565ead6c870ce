-- The entries that differ between each version and the one before it.
-- uses: download_manifest
WITH pairs AS (
    SELECT version, lag(version) OVER (ORDER BY version) AS previous_version
    FROM registry_snapshots QUALIFY previous_version IS NOT NULL
), newer AS (
    SELECT pairs.*, abr, fil, upd, siz FROM pairs JOIN download_manifest USING (version)
), older AS (
    SELECT pairs.*, abr, fil, upd, siz
    FROM pairs JOIN download_manifest ON download_manifest.version = previous_version
)
SELECT version, abr, previous_version,
    CASE WHEN older.abr IS NULL THEN 'added' WHEN newer.abr IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    older.upd AS old_upd, newer.upd AS new_upd
FROM newer FULL JOIN older USING (version, previous_version, abr)
WHERE [newer.abr, newer.fil, newer.upd, newer.siz]
    IS DISTINCT FROM [older.abr, older.fil, older.upd, older.siz]
