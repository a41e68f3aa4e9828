WITH classed AS (
    SELECT
        flow_id, class_id,
        coalesce(string_split(class_id, '.')[-1] IN (
            'OLEDBSource', 'ExcelSource', 'FlatFileSource', 'XMLSource', 'SqlServerCompactSource',
            'OLEDBDestination', 'SqlServerDestination', 'FlatFileDestination',
            'DerivedColumn', 'ConditionalSplit', 'Lookup', 'Aggregate', 'DataConversion',
            'DataConvert', 'Sort', 'UnionAll', 'Merge'
        ), false) AS supported,
        count(DISTINCT [class_id]) FILTER (NOT supported) OVER (PARTITION BY flow_id) AS blockers
    FROM flow_components
)
SELECT
    class_id, supported,
    count(*) AS components,
    count(DISTINCT flow_id) AS flows,
    count(*) / (SELECT count(*) FROM flow_components) AS share,
    count(DISTINCT flow_id) FILTER (NOT supported AND blockers = 1) AS sole_blocker_flows
FROM classed
GROUP BY class_id, supported
