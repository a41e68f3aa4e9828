-- Without the messages, whose wording is free.
WITH mappings AS (SELECT *, lower(transformation_rule) AS rule FROM ${estate.filled_mappings})
SELECT mapping_id, project_id, 'complex_rule' AS warning FROM mappings
WHERE regexp_matches(rule, 'case\s+when|(substring|datepart|cast|convert|isnull|coalesce)\s*\(')
UNION ALL
SELECT mapping_id, project_id, name FROM mappings
JOIN unnest(['newid()', 'getdate()', 'sysdatetime()', 'user_name()', 'suser_name()']) t(name)
    ON contains(rule, name)
UNION ALL
SELECT mapping_id, project_id, 'reserved_word' FROM mappings
WHERE lower(target_column) IN string_split(
    -- SQL keywords that make awkward column names.
    'select from where group order having union join inner outer left right on as distinct all '
    || 'and or not in exists between like is null true false case when then else end', ' '
)
UNION ALL
SELECT mapping_id, project_id, 'special_characters' FROM mappings
WHERE NOT regexp_full_match(target_column, '\w*')
UNION ALL
SELECT mapping_id, project_id, 'long_name' FROM mappings WHERE length(target_column) > 100
UNION ALL
SELECT mapping_id, project_id, 'derived_without_rule' FROM mappings WHERE is_derived AND rule = ''
