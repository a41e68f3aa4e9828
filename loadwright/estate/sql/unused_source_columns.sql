WITH RECURSIVE cols AS ${estate.flow_columns},
used AS (
    SELECT flow_id, lineage_id FROM cols WHERE class_id LIKE '%Destination'
    UNION
    SELECT flow_id, unnest(input_ids) FROM used JOIN cols USING (flow_id, lineage_id)
)
SELECT flow_id, component_no, lineage_id, column_name
FROM cols ANTI JOIN used USING (flow_id, lineage_id)
WHERE class_id LIKE '%Source'
