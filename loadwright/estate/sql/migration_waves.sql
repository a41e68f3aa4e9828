WITH RECURSIVE direct AS ${estate.table_edges}, closure AS ${estate.table_upstream_closure},
members AS (
    SELECT table_name, min(other) AS unit_name, count(*) AS unit_size
    FROM (
        SELECT table_name, table_name AS other
        FROM (SELECT unnest([src, dst]) AS table_name FROM direct)
        UNION (
            SELECT table_name, upstream_name FROM closure
            INTERSECT
            SELECT upstream_name, table_name FROM closure
        )
    )
    GROUP BY ALL
), between_units AS (
    SELECT DISTINCT a.unit_name AS feeder, b.unit_name AS fed
    FROM direct JOIN members a ON a.table_name = src JOIN members b ON b.table_name = dst
    WHERE feeder <> fed
), depths AS (
    SELECT unit_name, 1 AS depth FROM members
    UNION
    SELECT fed, depth + 1 FROM depths JOIN between_units ON feeder = unit_name
)
SELECT
    members.*,
    unit_size > 1 OR table_name IN (SELECT src FROM direct WHERE src = dst) AS on_loop,
    wave
FROM members JOIN (SELECT unit_name, max(depth) AS wave FROM depths GROUP BY ALL) USING (unit_name)
