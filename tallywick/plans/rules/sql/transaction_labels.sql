-- uses: unusual_payments, unusual_credits, category_increases, income_shares, new_subscriptions
-- uses: subscription_increases, outsized_expenses, pattern_anomalous_wire
-- The labels that do not depend on any entity table.
SELECT 'txn' AS event_kind, transaction_id AS event_id, label FROM (
    FROM unusual_payments UNION ALL BY NAME FROM unusual_credits UNION ALL BY NAME FROM category_increases
    UNION ALL BY NAME FROM income_shares UNION ALL BY NAME FROM new_subscriptions
    UNION ALL BY NAME FROM subscription_increases UNION ALL BY NAME FROM outsized_expenses
    UNION ALL BY NAME FROM pattern_anomalous_wire
)
