-- uses: scored, rolling_category_30d
SELECT transaction_id, customer_id, amount_30d, income,
       (amount_30d * 10000)::BIGINT // (income * 100)::BIGINT AS share_pct,
       'I-12:' || merchant_category || ':' || share_pct || 'pct' AS label
FROM scored JOIN rolling_category_30d USING (transaction_id, customer_id, merchant_category)
WHERE merchant_category NOT IN ('internal_transfer', 'salary_income', 'b2b_transfer', 'investment')
  AND income > 0 AND amount_30d > 0.3 * income
