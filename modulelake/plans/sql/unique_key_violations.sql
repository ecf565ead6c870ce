-- The values of abr plus key that repeat among the valid translations.
-- uses: listed_rows, module_verdicts
SELECT table_name, abr, key_text, count(*) AS copies, count(DISTINCT module) AS modules
FROM listed_rows JOIN module_verdicts USING (module, mtype)
WHERE valid AND mtype = 'bible' AND key IS NOT NULL
GROUP BY table_name, abr, key, key_text HAVING count(*) > 1
