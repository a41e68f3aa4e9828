WITH RECURSIVE edges AS ${estate.table_edges},
reach(src, dst, hops) USING KEY (src, dst) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.src, e.dst, r.hops + 1
    FROM reach r
    JOIN edges e ON e.src = r.dst
    ANTI JOIN recurring.reach k ON k.src = r.src AND k.dst = e.dst
)
SELECT
    dst AS table_name, src AS upstream_name, hops,
    src NOT IN (SELECT dst FROM edges WHERE src <> dst) AS is_origin
FROM reach
WHERE src <> dst
