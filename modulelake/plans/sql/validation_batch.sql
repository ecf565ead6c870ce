-- The first 20,000 attached translations by name.
SELECT module, abr, (row_number() OVER (ORDER BY module))::INTEGER AS position
FROM modules_status WHERE attached AND mtype = 'bible' QUALIFY position <= 20000
