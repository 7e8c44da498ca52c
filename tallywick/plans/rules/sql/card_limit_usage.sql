-- uses: scored
SELECT transaction_id, c.card_id, customer_id, plafond_used / plafond_limit AS usage_ratio,
       'I-16:' || c.card_id AS label
FROM scored JOIN cards c USING (customer_id)
WHERE card_type = 'credit' AND status = 'active' AND plafond_limit > 0 AND plafond_used > 0.8 * plafond_limit
