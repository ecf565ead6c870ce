-- What each stage would take from the module ledger, by type and in total.
SELECT coalesce(mtype, '(all)') AS mtype, count(*) AS modules,
    count(*) FILTER (attached) AS attached_modules,
    count(*) FILTER (NOT attached) AS to_attach,
    count(attach_error) FILTER (NOT attached) AS attach_failed,
    count(*) FILTER (attached AND is_bible) AS to_validate,
    count(*) FILTER (valid AND is_bible) AS to_consolidate
FROM (SELECT *, mtype = 'bible' AS is_bible FROM modules_status) GROUP BY ROLLUP (mtype)
