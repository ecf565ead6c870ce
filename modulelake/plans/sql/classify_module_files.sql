-- The folder's module files under both naming rules.
WITH listed AS (
    SELECT path[:-9] AS module, string_split(path[:-9], '.') AS parts, octet_length(content) AS size
    FROM module_files WHERE regexp_full_match(path, '[^./][^/]*\.SQLite3')
), typed AS (
    SELECT module, parts[1] AS abr,
        CASE WHEN len(parts) = 1 THEN 'bible'
            WHEN parts[-1] IN ('bible', 'dictionary', 'commentaries', 'plan', 'devotions',
                'crossreferences', 'subheadings') THEN parts[-1]
        END AS mtype,
        coalesce(nullif(parts[2], ''), 'bible') AS second_type, size
    FROM listed
)
SELECT *, count(mtype) OVER (PARTITION BY abr, mtype) > 1 AS collides FROM typed
