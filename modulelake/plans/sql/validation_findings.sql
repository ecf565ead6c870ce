-- Every fault of every attached module.
-- uses: module_faults
SELECT module, mtype, table_name, kind, detail, occurrences
FROM module_faults JOIN modules_status USING (module, mtype) WHERE attached
