-- uses: all_facts
WITH totals AS (
    SELECT customer_id, (count(*) < 5)::INT AS is_cold_start, count(*) FILTER (day >= '2025-08-31') AS w30_count,
           sum(if(day >= '2025-08-31', amount, 0)) AS w30_sum, count(*) AS w365_count, sum(amount) AS w365_sum
    FROM all_facts WHERE day BETWEEN '2024-07-01' AND '2025-09-30' GROUP BY ALL
), parties AS (
    SELECT customer_id, token, count(*) AS facts
    FROM all_facts WHERE day BETWEEN '2024-09-30' AND '2025-09-30' AND party <> '' GROUP BY ALL
)
SELECT totals.*, count(token) AS profile_count, first(token ORDER BY facts DESC, token) AS top_token
FROM totals LEFT JOIN parties USING (customer_id) GROUP BY ALL
