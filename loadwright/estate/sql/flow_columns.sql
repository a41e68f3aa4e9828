-- The first column of each lineage id in a flow.
SELECT DISTINCT ON (flow_id, c.lineage_id)
    flow_id, component_no, coalesce(class_id, '') AS class_id, table_name, c.*
FROM (
    SELECT *, unnest(column_list) AS c, generate_subscripts(column_list, 1) AS place
    FROM flow_components JOIN ${estate.normalize_names} USING (component_id)
)
ORDER BY component_no, component_id, place
