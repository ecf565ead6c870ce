-- Entries and modules, counted by the stem of their file names.
-- uses: download_manifest
WITH sides AS (
    SELECT split_part(fil, '.', 1) AS stem, abr, version FROM download_manifest WHERE fil NOT NULL
    UNION ALL BY NAME
    SELECT abr AS stem, attached FROM modules_status
)
SELECT stem, count(DISTINCT abr) AS entries, max(version) AS last_version,
    count(attached) AS modules, count(*) FILTER (attached) AS attached_modules,
    CASE WHEN modules = 0 THEN 'no_module' WHEN entries = 0 THEN 'no_entry' ELSE 'matched'
    END AS state
FROM sides GROUP BY stem
