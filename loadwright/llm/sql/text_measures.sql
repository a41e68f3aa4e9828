WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT *, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS run
    FROM words
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
), counted AS (
    SELECT *, count(run) OVER (PARTITION BY row_no, run) AS copies FROM runs
), covered AS (
    SELECT row_no
    FROM counted
    QUALIFY max(copies) OVER (PARTITION BY row_no ORDER BY place ROWS 2 PRECEDING) > 1
), lines AS (
    SELECT row_no, line
    FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           (SELECT count(*) - count(DISTINCT line) FROM lines WHERE row_no = texts.row_no) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE row_no = texts.row_no) AS n_repeat_words
    FROM texts
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM measured
