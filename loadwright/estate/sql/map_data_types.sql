SELECT
    data_type,
    CASE
        WHEN name IN ('i8', 'ui4') THEN 'Long'
        WHEN name IN ('i2', 'ui2') THEN 'Short'
        WHEN name IN ('i1', 'ui1') THEN 'Byte'
        WHEN name = 'r4' THEN 'Float'
        WHEN name = 'date' THEN 'Date'
        WHEN name IN ('cy', 'decimal', 'numeric') THEN 'Decimal'
        WHEN name = 'bytes' THEN 'Binary'
        WHEN contains(name, 'str') THEN 'String'
        WHEN regexp_matches(name, 'i4|int') THEN 'Integer'
        WHEN regexp_matches(name, 'r8|float|double') THEN 'Double'
        WHEN contains(name, 'bool') THEN 'Boolean'
        WHEN regexp_matches(name, 'dt|timestamp') THEN 'Timestamp'
        ELSE 'String'
    END AS target_type,
    CASE name WHEN 'ui1' THEN 'Short' WHEN 'ui2' THEN 'Integer' WHEN 'dbdate' THEN 'Date'
        ELSE target_type END AS safe_type,
    column_count
FROM (
    SELECT c.data_type, lower(trim(c.data_type)) AS name, count(*) AS column_count
    FROM (SELECT unnest(column_list) AS c FROM flow_components)
    GROUP BY ALL
)
