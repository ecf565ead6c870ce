-- The listed rows of valid translations and accepted dictionaries, in tables that repeat no key.
-- uses: listed_rows, module_faults, module_verdicts
SELECT listed_rows.*, abr
FROM listed_rows
JOIN module_verdicts USING (module, mtype)
ANTI JOIN module_faults USING (module, mtype, table_name)
WHERE valid AND (mtype = 'bible' OR module NOT IN (SELECT module FROM denylist))
