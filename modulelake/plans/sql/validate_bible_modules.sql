-- The module ledger's verdicts, renewed for the attached translations.
-- uses: module_verdicts
SELECT module, valid, validation_error FROM module_verdicts WHERE mtype = 'bible'
UNION ALL
SELECT module, valid, validation_error FROM modules_status WHERE NOT (attached AND mtype = 'bible')
