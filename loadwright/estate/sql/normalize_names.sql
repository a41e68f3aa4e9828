SELECT
    component_id,
    coalesce(nullif(regexp_extract(bare, '(?i)from\s+([^\s,]+)', 1), ''), bare) AS table_name,
    string_split(location, CASE WHEN contains(location, '\') THEN '\' ELSE '/' END)[-1] AS file_name
FROM (
    SELECT
        component_id,
        trim(coalesce(nullif(open_rowset, ''), nullif(sql_command, '')), e' \t\r\n') AS written,
        regexp_replace(written, '[\[\]"'']', '', 'g') AS bare,
        nullif(regexp_extract(connection_string, 'Data Source=([^;]+)', 1), '') AS setting,
        trim(setting, e' \t\r\n') AS location
    FROM flow_components
)
