SELECT
    lower(target_table) AS target_table,
    lower(target_column) AS target_column,
    count(*) AS mappings,
    count(DISTINCT lower(data_type)) FILTER (data_type <> '') AS type_count,
    count(DISTINCT lower(source)) FILTER (ways > 1) AS ambiguous_sources
FROM (
    SELECT
        *,
        count(DISTINCT [lower(source_column), transformation_rule])
            OVER (PARTITION BY lower(target_table), lower(target_column), lower(source)) AS ways
    FROM ${estate.filled_mappings}
    WHERE target_table <> '' AND target_column <> ''
)
GROUP BY 1, 2
HAVING type_count > 1 OR ambiguous_sources > 0
