-- uses: scored_with_profile
SELECT transaction_id, customer_id, amount, payment_count, amount_avg,
       CASE WHEN amount > 1.2 * amount_avg THEN 'I-03:' WHEN amount < 0.8 * amount_avg THEN 'I-04:' END || token
           AS label
FROM scored_with_profile WHERE amount > 0 AND payment_count >= 6 AND amount_avg > 0 AND label NOT NULL
