-- uses: counterpart_profiles
SELECT customer_id, count(*) FILTER (direction = 'INBOUND') AS inbound_count,
       count(*) FILTER (direction = 'OUTBOUND') AS outbound_count,
       count(*) FILTER (direction = 'OUTBOUND' AND is_subscription) AS subscription_count,
       sum(if(direction = 'OUTBOUND' AND is_subscription, abs(amount_avg), 0)) AS subscription_cost,
       count(*) FILTER (expected_next <= '2025-06-30') AS overdue_count,
       min(expected_next) FILTER (expected_next > '2025-06-30') AS next_due,
       first(counterpart_token ORDER BY expected_next, counterpart_token)
           FILTER (expected_next > '2025-06-30') AS next_token
FROM counterpart_profiles WHERE is_recurring GROUP BY ALL
