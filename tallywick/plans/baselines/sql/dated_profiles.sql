-- uses: booked, booked_tokens
-- Counterpart profiles as of the end of May and of June 2025.
WITH totals AS (
    SELECT as_of, customer_id, party, token, count(*) AS payment_count, sum(amount) AS amount_sum,
           (round_even(sum(cents) / count(*), 0) / 100)::DECIMAL(15, 2) AS amount_avg,
           (round_even(sqrt(count(*) * sum(cents::HUGEINT * cents) - sum(cents) * sum(cents)) / count(*), 0) / 100)
               ::DECIMAL(15, 2) AS amount_std,
           min(amount) AS amount_min, max(amount) AS amount_max, min(day) AS first_seen, max(day) AS last_seen,
           count(DISTINCT date_trunc('month', day))::INT AS months_active,
           last(merchant_category ORDER BY us // 1000000, transaction_id) AS merchant_category,
           last(channel ORDER BY us // 1000000, transaction_id) AS channel
    FROM booked JOIN booked_tokens USING (party)
    JOIN (VALUES (DATE '2025-05-31'), (DATE '2025-06-30')) AS days(as_of)
        ON day BETWEEN as_of - INTERVAL 12 MONTH AND as_of
    GROUP BY ALL
)
SELECT *, if(amount_avg > 0, 'INBOUND', 'OUTBOUND') AS direction,
       if(months_active >= 2, round_even(300 * months_active / payment_count, 0) / 10, 0)::DECIMAL(4, 1)
           AS interval_days,
       months_active >= 3 AND interval_days > 0 AND interval_days <= 45 AS is_recurring,
       is_recurring AND abs(amount_avg) > 0.01 AND amount_std < 0.15 * abs(amount_avg)
           AND channel IN ('sepa_dd', 'wire', 'instant') AS is_subscription,
       if(interval_days > 0, last_seen + round_even(interval_days::DOUBLE, 0)::INT, NULL) AS expected_next
FROM totals
