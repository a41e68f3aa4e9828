SELECT
    project_id,
    count(*) AS mappings,
    coalesce(sum(i.n), 0)::BIGINT AS issues,
    coalesce(sum(w.n), 0)::BIGINT AS warnings,
    count(i.n) AS mappings_with_issues,
    count(coalesce(i.n, w.n)) AS mappings_with_findings,
    count(*) FILTER (i.n > 0 OR w.n > 2) AS mappings_to_review
FROM mapping_rows
LEFT JOIN (SELECT mapping_id, count(*) AS n FROM ${estate.mapping_issues} GROUP BY ALL) i
    USING (mapping_id)
LEFT JOIN (SELECT mapping_id, count(*) AS n FROM ${estate.mapping_warnings} GROUP BY ALL) w
    USING (mapping_id)
GROUP BY ALL
