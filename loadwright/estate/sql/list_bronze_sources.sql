SELECT
    project_id,
    CASE WHEN source_file = '' THEN 'table' ELSE 'file' END AS source_type,
    source AS source_name,
    CASE
        WHEN source_file = '' THEN NULL
        WHEN source ILIKE '%.xlsx' OR source ILIKE '%.xls' THEN 'excel'
        WHEN source ILIKE '%.csv' THEN 'csv'
        WHEN source ILIKE '%.parquet' THEN 'parquet'
        ELSE 'delimited'
    END AS file_format,
    'bronze_' || regexp_replace(lower(source), '[.-]', '_', 'g') AS bronze_table,
    count(*) AS mapping_count
FROM ${estate.filled_mappings}
WHERE source <> ''
GROUP BY ALL
