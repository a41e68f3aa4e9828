WITH RECURSIVE edges AS ${estate.table_edges},
both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
members(table_name, group_name) USING KEY (table_name) AS (
    SELECT DISTINCT src, src FROM both_ways
    UNION ALL
    SELECT dst, min(m.group_name)
    FROM members m
    JOIN both_ways ON src = m.table_name
    JOIN recurring.members k ON k.table_name = dst AND m.group_name < k.group_name
    GROUP BY dst
), projects AS (
    SELECT group_name, count(DISTINCT project_id) AS group_projects
    FROM ${estate.filled_mappings} JOIN members ON table_name = lower(source)
    WHERE target_table <> ''
    GROUP BY ALL
)
SELECT table_name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, group_projects
FROM members JOIN projects USING (group_name)
