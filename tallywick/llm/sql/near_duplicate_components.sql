WITH RECURSIVE sets AS (
  SELECT doc_id, list_distinct([
    array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)
  ]) AS shingles
  FROM (
    SELECT doc_id, regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x20\x09-\x0D]+') AS words
    FROM documents)
), held AS (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
  SELECT one.doc_id AS one, two.doc_id AS two FROM held one JOIN held two USING (shingle)
  GROUP BY one.doc_id, two.doc_id, one.size, two.size
  HAVING 100 * count(*) >= 85 * (one.size + two.size - count(*))
), reached AS (
  SELECT doc_id, doc_id AS other FROM sets
  UNION SELECT doc_id, two FROM reached JOIN links ON other = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
