-- The catalog's modules that are not denylisted, typed by the second segment of their name.
SELECT DISTINCT module, split_part(module, '.', 1) AS abr,
    coalesce(nullif(split_part(module, '.', 2), ''), 'bible') AS mtype
FROM module_columns ANTI JOIN denylist USING (module)
