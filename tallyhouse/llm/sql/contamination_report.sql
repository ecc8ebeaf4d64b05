WITH texts AS (
    SELECT false AS is_item, doc_id AS id, row_number() OVER () AS number, text FROM documents
    UNION ALL
    SELECT true, item_id, row_number() OVER (), text FROM benchmark
),
split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
words AS MATERIALIZED (
    SELECT is_item, id, place, n_words, list(word) OVER ahead AS following
    FROM (
        SELECT is_item, id, number, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n_words
        FROM split
    )
    WINDOW ahead AS (PARTITION BY is_item, number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
phrases AS (
    SELECT id AS item_id, following AS phrase FROM words WHERE is_item AND (place = 1 OR place + 12 <= n_words)
),
tried AS (
    SELECT id AS doc_id, place, following[:width] AS phrase
    FROM words, (SELECT DISTINCT len(phrase) AS width FROM phrases)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit FROM tried JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
