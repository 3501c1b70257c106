WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT false, item_id, text FROM benchmark
),
occurrences AS (
    SELECT is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM occurrences WHERE is_document GROUP BY ALL),
asked AS (SELECT id AS item_id, term, count(*) AS repeats FROM occurrences WHERE NOT is_document GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
norms AS (SELECT doc_id, 25 + 75 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((SELECT 2 * count(*) + 2 FROM lengths) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings
    GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(repeats * w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
