-- Walks every chain without a repeated column, and keeps the best for each pair of ends.
WITH RECURSIVE cols AS ${estate.flow_columns},
links AS (
    SELECT
        flow_id, lineage_id, unnest(input_ids) AS input_id,
        generate_subscripts(input_ids, 1) AS place,
        class_id LIKE '%DerivedColumn' AS derives,
        CASE
            WHEN derives THEN coalesce(expr_text, '')
            WHEN regexp_matches(class_id, 'DataConver(t|sion)$')
                THEN concat('Convert to ', data_type)
            WHEN class_id LIKE '%Lookup' THEN concat('Lookup: ', table_name)
        END AS piece
    FROM cols
), chains AS (
    SELECT
        flow_id, lineage_id AS target_id, lineage_id AS reached, [lineage_id] AS seen,
        []::BIGINT[] AS places, NULL::VARCHAR AS rule, false AS derived
    FROM cols WHERE class_id LIKE '%Destination'
    UNION ALL
    SELECT
        c.flow_id, target_id, input_id, seen || [input_id], places || [place],
        coalesce(piece || ' | ' || rule, piece, rule), derived OR derives
    FROM chains c JOIN links l ON l.flow_id = c.flow_id AND l.lineage_id = c.reached
    WHERE NOT list_contains(seen, input_id)
), best AS (
    SELECT DISTINCT ON (c.flow_id, target_id, reached) c.*, s.column_name
    FROM chains c JOIN cols s ON s.flow_id = c.flow_id AND s.lineage_id = c.reached
    WHERE s.class_id LIKE '%Source'
    ORDER BY len(places), places
)
SELECT
    t.flow_id, t.lineage_id AS target_lineage_id, t.column_name AS target_column,
    reached AS source_lineage_id, b.column_name AS source_column, len(places)::INT AS hops,
    rule AS transformation_rule, derived AS is_derived
FROM cols t LEFT JOIN best b ON b.flow_id = t.flow_id AND b.target_id = t.lineage_id
WHERE t.class_id LIKE '%Destination'
