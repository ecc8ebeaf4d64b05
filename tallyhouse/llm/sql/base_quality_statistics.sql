WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n_words FROM split
),
windows AS (
    SELECT *, CASE WHEN place + 4 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
starts AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS repeated FROM windows
),
repeats AS (
    SELECT doc_id, count(*) AS repeat_words
    FROM (FROM starts QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING))
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * n_repeat_words > 20 * len(words) AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
