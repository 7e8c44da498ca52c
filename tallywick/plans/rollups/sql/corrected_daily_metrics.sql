-- uses: transaction_merge
SELECT customer_id, transaction_date::DATE AS day, count(*) AS txn_count, sum(amount) AS amount_sum,
       min(amount) AS amount_min, max(amount) AS amount_max,
       sum(if(amount > 0 AND channel IN ('wire', 'instant'), amount, 0)) AS income
FROM transaction_merge GROUP BY ALL
