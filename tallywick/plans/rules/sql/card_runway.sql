-- uses: scored, rolling_spend_7d
SELECT transaction_id, c.card_id, customer_id, spend_7d,
       floor(((plafond_limit - plafond_used) * 700)::BIGINT / (spend_7d * 100)::BIGINT)::BIGINT AS days_left,
       'I-17:' || c.card_id || ':' || days_left || 'd' AS label
FROM scored JOIN rolling_spend_7d USING (transaction_id, customer_id) JOIN cards c USING (customer_id)
WHERE card_type = 'credit' AND status = 'active' AND plafond_limit > 0 AND spend_7d > 0
  AND (plafond_limit - plafond_used) * 7 <= 4 * spend_7d
