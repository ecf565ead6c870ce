-- The manifest of the highest stored version.
-- uses: download_manifest
SELECT version, abr, fil, upd, siz, hid, urls
FROM download_manifest WHERE version = (SELECT max(version) FROM registry_snapshots)
