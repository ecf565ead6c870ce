-- Every key that repeats within an attached module.
-- uses: listed_rows
SELECT module, table_name,
    row_number() OVER (PARTITION BY module, table_name ORDER BY key) AS key_rank,
    key_text, count(*) AS copies, count(DISTINCT rest) AS variants
FROM listed_rows JOIN modules_status USING (module, mtype)
WHERE attached AND key IS NOT NULL
GROUP BY module, table_name, key, key_text HAVING count(*) > 1
