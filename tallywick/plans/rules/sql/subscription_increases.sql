-- uses: scored_with_profile
SELECT transaction_id, customer_id, amount, payment_count, amount_avg, 'I-14:' || token AS label
FROM scored_with_profile WHERE is_subscription AND abs(amount) > 1.15 * abs(amount_avg)
