-- The tables of the modules that are not denylisted.
-- uses: named_modules, held_columns
SELECT DISTINCT module, abr, mtype, table_name FROM named_modules JOIN held_columns USING (module)
