SELECT DISTINCT lower(source) AS src, lower(target_table) AS dst
FROM ${estate.filled_mappings}
WHERE source <> '' AND target_table <> ''
