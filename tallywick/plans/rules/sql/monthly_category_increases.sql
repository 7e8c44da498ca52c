-- uses: aged
SELECT customer_id, merchant_category, count(*) FILTER (age <= 30) AS count_30d,
       sum(if(age <= 30, abs(amount), 0)) AS amount_30d,
       sum(if(age BETWEEN 31 AND 90, abs(amount), 0)) AS prior_amount, 'I-07:' || merchant_category AS label
FROM (FROM aged QUALIFY count(*) OVER (PARTITION BY customer_id) >= 5)
WHERE merchant_category NOT IN ('internal_transfer', 'salary_income', 'b2b_transfer', 'investment')
GROUP BY customer_id, merchant_category
HAVING count_30d >= 3 AND prior_amount > 0 AND amount_30d > 0.6 * prior_amount
