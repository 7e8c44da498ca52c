-- uses: scored_with_profile
SELECT transaction_id, customer_id, payment_count, first_seen, 'I-13:' || token AS label
FROM scored_with_profile WHERE is_recurring AND day - first_seen <= 180
