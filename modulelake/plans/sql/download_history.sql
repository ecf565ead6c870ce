-- The runs of consecutive versions in which an entry stayed the same.
-- uses: download_manifest
WITH steps AS (
    SELECT version, row_number() OVER (ORDER BY version) AS step FROM registry_snapshots
), islands AS (
    SELECT *, step - row_number() OVER (PARTITION BY abr, fil, upd, siz ORDER BY step) AS island
    FROM download_manifest JOIN steps USING (version)
)
SELECT abr, min(version) AS first_version, max(version) AS last_version, count(*) AS versions,
    fil, upd, siz, max(version) = (SELECT max(version) FROM steps) AS is_current
FROM islands GROUP BY abr, fil, upd, siz, island
