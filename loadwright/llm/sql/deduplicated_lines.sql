WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
), windows AS (
    SELECT *, list(line) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS run
    FROM lines
), judged AS (
    SELECT *, len(run) = 3
        AND regexp_matches(array_to_string(run, ''), '[^\x20\x09-\x0D]')
        AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), covered AS (
    SELECT *,
           bool_or(is_later) OVER (in_text ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS removed,
           bool_or(is_later) OVER (in_text ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
       count(line) AS n_lines,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), left(text, 0)) AS text
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, text
