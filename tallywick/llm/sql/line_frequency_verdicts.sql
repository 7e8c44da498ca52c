WITH texts AS (
  SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents
), lines AS (
  SELECT doc_id, source, version, line, place, regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+') AS words,
    regexp_replace(array_to_string(words, ' '), '[0-9]+', '0', 'g') AS normal
  FROM (
    SELECT doc_id, source, md5(body) AS version, unnest(string_split(body, chr(10))) AS line,
      generate_subscripts(string_split(body, chr(10)), 1) AS place
    FROM texts)
  WHERE len(words) > 0
), judged AS (
  SELECT *, count(DISTINCT version) OVER (PARTITION BY source, normal) AS holders,
    holders > 20 OR holders >= 4 AND 100 * holders > 30 * count(DISTINCT version) OVER (PARTITION BY source) AS goes
  FROM lines
), by_line AS (
  SELECT doc_id, count(*) - count(DISTINCT line) AS repeats, count(*) FILTER (goes) AS removed,
    sum(len(words)) FILTER (goes)::BIGINT AS removed_words, list(place) FILTER (goes) AS places
  FROM judged GROUP BY doc_id
), repeated AS (
  SELECT doc_id, place FROM (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
      unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM texts)
  QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), by_word AS (
  SELECT doc_id, count(DISTINCT word) AS covered
  FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(repeats, 0) AS n_dup_lines,
  coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
  NOT base_failed AND 100 * coalesce(removed_words, 0) <= 70 * n_words
    AND n_words - coalesce(removed_words, 0) >= 50 AS kept,
  coalesce(removed, 0) AS n_removed_lines, coalesce(removed_words, 0) AS n_removed_words,
  coalesce(array_to_string(
    [line FOR line, n IN string_split(body, chr(10)) IF NOT list_contains(coalesce(places, []), n)], chr(10)
  ), '') AS clean_text
FROM texts LEFT JOIN by_line USING (doc_id) LEFT JOIN by_word USING (doc_id)
