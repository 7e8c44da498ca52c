-- uses: scored
SELECT transaction_id, customer_id, amount, w90_min, 'I-18' AS label
FROM scored WHERE amount < 0 AND w90_min <> 0 AND abs(amount) > 1.5 * abs(w90_min)
