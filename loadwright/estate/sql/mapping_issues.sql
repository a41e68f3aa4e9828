-- Without the messages, whose wording is free.
SELECT *
FROM (
    SELECT
        mapping_id, project_id,
        unnest([
            CASE WHEN source = '' THEN 'missing_source' END,
            CASE WHEN source_column = '' THEN 'missing_source_column' END,
            CASE WHEN target_table = '' THEN 'missing_target_table' END,
            CASE WHEN target_column = '' THEN 'missing_target_column' END,
            CASE WHEN data_type = '' THEN 'missing_data_type' END,
            CASE WHEN regexp_matches(source_column, 'date|time|created|modified|updated', 'i')
                AND lower(data_type) NOT IN ('', 'timestamp', 'date') THEN 'temporal_type' END,
            CASE WHEN regexp_matches(source_column, 'id|_key|key_', 'i')
                AND lower(data_type) NOT IN ('', 'integer', 'long', 'string') THEN 'id_type' END,
            CASE WHEN regexp_matches(source_column, 'amount|price|cost|value|total', 'i')
                AND lower(data_type) NOT IN ('', 'double', 'decimal', 'float')
                THEN 'amount_type' END
        ]) AS issue
    FROM ${estate.filled_mappings}
)
WHERE issue IS NOT NULL
