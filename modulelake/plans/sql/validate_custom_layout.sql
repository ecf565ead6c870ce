-- Order lines checked by supplier.
WITH keys AS (
    SELECT l_suppkey, l_orderkey, l_linenumber, count(*) AS copies,
        count(*) > 1 AND l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AS repeats,
        count(l_quantity) - count(try_cast(round(l_quantity) AS INTEGER)) AS unreadable
    FROM lineitem WHERE l_suppkey IS NOT NULL GROUP BY l_suppkey, l_orderkey, l_linenumber
)
SELECT l_suppkey, sum(copies)::BIGINT AS row_count, sum(unreadable)::BIGINT AS bad_casts,
    count(*) FILTER (repeats) AS repeated_keys,
    min(l_orderkey) FILTER (repeats) AS first_orderkey,
    first(l_linenumber ORDER BY l_orderkey, l_linenumber) FILTER (repeats) AS first_linenumber,
    bad_casts = 0 AND repeated_keys = 0 AS valid
FROM keys GROUP BY l_suppkey
