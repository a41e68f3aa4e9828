-- Mappings with '' for missing text, and with their source.
SELECT
    mapping_id, project_id, is_derived,
    coalesce(COLUMNS('^(source_|target_|data_type|transformation_rule)'), ''),
    CASE WHEN source_file <> '' THEN source_file ELSE coalesce(source_table, '') END AS source
FROM mapping_rows
