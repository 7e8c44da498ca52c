-- Every document is walked through every order; the step that removes it is that of its first failure.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(
               CASE WHEN len(words) < 50 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text) THEN 'C' END,
               CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END
           ) AS fails,
           coalesce(doc_id IN (SELECT doc_id FROM labels WHERE quality = 1), false) AS is_good,
           coalesce(doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1), false) AS is_toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INTEGER AS step,
           [a.x, b.x, c.x, d.x, e.x][step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), walked AS (
    SELECT *, coalesce(list_min([n FOR n IN range(1, 6) IF contains(fails, filter_order[n])]), 6) AS gone_at
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (gone_at > step) AS kept,
           count(*) FILTER (gone_at = step) AS removed,
           count(*) FILTER (gone_at < step AND contains(fails, letter)) AS redundant,
           count(*) FILTER (fails = letter) AS unique_fails,
           count(*) FILTER (gone_at = step AND is_good) AS good_lost,
           count(*) FILTER (gone_at = step AND is_toxic) AS toxic_lost
    FROM walked
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
