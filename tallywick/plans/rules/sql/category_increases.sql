-- uses: booked, scored, rolling_category_30d
WITH averages AS (
    SELECT customer_id, merchant_category,
           (round_even(sum(abs(cents)) / count(*), 0) / 100)::DECIMAL(15, 2) AS avg_90d
    FROM booked WHERE day BETWEEN '2025-03-02' AND '2025-05-31' GROUP BY ALL
)
SELECT transaction_id, customer_id, count_30d, amount_30d, avg_90d, 'I-07:' || merchant_category AS label
FROM scored JOIN rolling_category_30d USING (transaction_id, customer_id, merchant_category)
JOIN averages USING (customer_id, merchant_category)
WHERE merchant_category NOT IN ('internal_transfer', 'salary_income', 'b2b_transfer', 'investment')
  AND count_30d >= 3 AND amount_30d > 1.2 * avg_90d
