-- uses: all_facts, transaction_merge
WITH appended AS (
    SELECT customer_id, date_trunc('month', day)::DATE AS month, count(*) AS n, sum(amount) AS total
    FROM all_facts GROUP BY ALL
), surviving AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month, count(*) AS n, sum(amount) AS total
    FROM transaction_merge GROUP BY ALL
)
SELECT customer_id, month, coalesce(a.n, 0) AS appended_count, coalesce(a.total, 0) AS appended_sum,
       coalesce(s.n, 0) AS true_count, coalesce(s.total, 0) AS true_sum, appended_sum - true_sum AS drift
FROM appended a FULL JOIN surviving s USING (customer_id, month)
WHERE appended_count <> true_count OR drift <> 0
