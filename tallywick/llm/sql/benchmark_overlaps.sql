WITH texts AS (
  SELECT source, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT 'document' AS source, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
  SELECT id::VARCHAR AS item_id, least(len(words), 13) AS size,
    unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
  FROM texts WHERE source = 'item' AND len(words) > 0
), phrases AS (
  SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place,
    unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
  FROM texts, (SELECT DISTINCT size FROM windows) WHERE source = 'document'
), hits AS (
  SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
  FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word FROM phrases JOIN windows USING (size, phrase))
  GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE source = 'document'
