-- uses: all_facts
SELECT customer_id, day, count(*) AS txn_count, sum(amount) AS amount_sum,
       count(*) FILTER (day < received::DATE) AS late_count, sum(amount) FILTER (day < received::DATE) AS late_sum,
       max(received::DATE - day)::INT AS max_days_late
FROM all_facts GROUP BY customer_id, day HAVING late_count > 0
