WITH named AS (
    FROM flow_components JOIN ${estate.normalize_names} USING (component_id)
), sources AS (
    SELECT DISTINCT ON (flow_id) * FROM named WHERE class_id LIKE '%Source'
    ORDER BY component_no, component_id
), flows AS (
    SELECT
        s.*,
        d.component_no AS destination_no,
        d.table_name AS destination_table,
        CASE WHEN len(d.column_list) > 0 THEN d.column_list ELSE s.column_list END AS targets
    FROM sources s
    LEFT JOIN named d ON d.flow_id = s.flow_id AND d.class_id LIKE '%Destination'
    WHERE len(s.column_list) > 0
), paired AS (
    SELECT *, unnest(targets) AS target, generate_subscripts(targets, 1)::INT AS ordinal FROM flows
)
SELECT
    flow_id, destination_no, ordinal, table_name AS source_table, file_name AS source_file,
    coalesce(column_list[ordinal], column_list[1]).column_name AS source_column,
    coalesce(
        destination_table, concat(regexp_replace(lower(flow_name), '[ -]', '_', 'g'), '_target')
    ) AS target_table,
    target.column_name AS target_column,
    types.target_type AS data_type
FROM paired
JOIN ${estate.map_data_types} types ON types.data_type IS NOT DISTINCT FROM target.data_type
