-- uses: all_facts
WITH used AS (
    SELECT *, DATE '2025-06-30' AS as_of FROM all_facts
    WHERE lsn IS NULL AND day BETWEEN '2024-04-01' AND '2025-06-30'
    UNION ALL SELECT *, DATE '2025-09-30' FROM all_facts
    WHERE day BETWEEN '2024-07-01' AND '2025-09-30'
      AND customer_id IN (SELECT customer_id FROM all_facts WHERE received >= '2025-09-30 23:55:00')
)
SELECT customer_id, as_of, (count(*) < 5)::INT AS is_cold_start,
       count(*) FILTER (as_of - day <= 30) AS w30_count, sum(if(as_of - day <= 30, amount, 0)) AS w30_sum,
       count(*) FILTER (as_of - day <= 90) AS w90_count, sum(if(as_of - day <= 90, amount, 0)) AS w90_sum,
       count(*) AS w365_count, sum(amount) AS w365_sum,
       sum(if(as_of - day <= 30 AND amount > 0 AND channel IN ('wire', 'instant'), amount, 0)) AS income
FROM used GROUP BY customer_id, as_of
QUALIFY as_of = max(as_of) OVER (PARTITION BY customer_id)
