-- uses: dated_profiles
SELECT customer_id, token AS counterpart_token, direction, payment_count, amount_sum, amount_avg, amount_std,
       amount_min, amount_max, if(direction = 'INBOUND', amount_max, amount_min) AS last_amount, first_seen,
       last_seen, months_active, merchant_category, channel, interval_days, is_recurring, is_subscription,
       expected_next
FROM dated_profiles WHERE as_of = '2025-06-30'
