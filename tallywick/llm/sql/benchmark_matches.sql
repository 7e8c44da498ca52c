-- Every document is scored for every item, with no bound and no pruning.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    ) AS terms
    FROM (
        SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
        UNION ALL
        SELECT DISTINCT NULL, item_id, true, text FROM benchmark
    )
), counts AS MATERIALIZED (
    SELECT row_id, doc_id, item_id, is_item, n, term, count(*) AS tf
    FROM (SELECT * EXCLUDE (terms), len(terms) AS n, unnest(terms) AS term FROM texts)
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT row_id) AS n_documents, sum(tf) AS n_terms FROM counts WHERE NOT is_item
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_documents) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus
    WHERE NOT is_item
    GROUP BY term
), scores AS (
    SELECT q.row_id AS query, q.item_id, d.row_id, d.doc_id,
           sum(q.tf * weight * ((1000000000 * d.tf) // (1000 * d.tf + 12 * (75 + (25 * d.n * n_documents) // n_terms))))
               AS score
    FROM counts q JOIN counts d USING (term) JOIN weights USING (term), corpus
    WHERE q.is_item AND NOT d.is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id,
       score::BIGINT AS score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
