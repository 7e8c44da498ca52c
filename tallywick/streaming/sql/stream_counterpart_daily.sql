-- uses: all_facts
SELECT customer_id, token AS counterpart_token, day, count(*) AS txn_count, sum(amount) AS amount_sum,
       min(amount) AS amount_min, max(amount) AS amount_max, avg(amount) AS amount_avg,
       stddev_pop(cents) / 100 AS amount_std,
       last(merchant_category ORDER BY date_trunc('second', ts), transaction_id, lsn) AS merchant_category,
       last(channel ORDER BY date_trunc('second', ts), transaction_id, lsn) AS channel
FROM all_facts WHERE lsn NOT NULL AND party <> '' GROUP BY ALL
