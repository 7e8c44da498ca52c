-- uses: all_facts, entity_versions, masked_topic_replica, stream_baseline_refresh
-- The stores as they would be without any erasure, less the rows of the erased.
WITH erased AS (
    SELECT customer_id FROM customers WHERE NOT is_active
    UNION SELECT record_key FROM entity_versions WHERE tbl = 'customers' AND (op = 'd' OR (body ->> 'is_active') = 'false')
), replicated AS (
    SELECT customer_id, count(*) AS n FROM masked_topic_replica WHERE customer_id NOT NULL GROUP BY ALL
), ledger AS (
    SELECT customer_id, count(*) AS n, sum(amount) AS total, count(DISTINCT day) AS days,
           count(DISTINCT (party, day)) FILTER (party <> '') AS party_days
    FROM all_facts GROUP BY ALL
)
SELECT customer_id, coalesce(replicated.n, 0) AS replica_rows, coalesce(ledger.n, 0) AS ledger_rows,
       coalesce(total, 0) AS ledger_sum, coalesce(days, 0) AS daily_rows, coalesce(party_days, 0) AS counterpart_rows,
       w365_count NOT NULL AS in_log, w365_count
FROM replicated FULL JOIN ledger USING (customer_id) LEFT JOIN stream_baseline_refresh USING (customer_id)
WHERE customer_id NOT IN (FROM erased)
