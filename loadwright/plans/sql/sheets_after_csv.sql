-- CSV has one empty field for both '' and null.
SELECT
    mapping_id, project_id,
    nullif(COLUMNS(* EXCLUDE (mapping_id, project_id, is_derived)), ''),
    is_derived
FROM mapping_rows
