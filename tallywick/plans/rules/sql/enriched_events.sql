-- uses: transaction_labels, card_limit_usage, card_runway, pattern_pre_churn, pattern_business_stress
-- uses: saving_trends, signalled_events, scoring_baselines
WITH fresh AS (
    FROM signalled_events WHERE ts >= '2025-06-01'
), labels AS (
    FROM transaction_labels
    UNION SELECT 'txn', transaction_id, label FROM card_limit_usage
    UNION SELECT 'txn', transaction_id, label FROM card_runway
    UNION SELECT 'app', event_id, label FROM pattern_pre_churn
    UNION SELECT event_kind, event_id, label FROM fresh JOIN pattern_business_stress USING (customer_id)
    UNION SELECT event_kind, event_id, code
    FROM fresh JOIN saving_trends USING (customer_id) LEFT JOIN crm_profiles USING (customer_id)
    WHERE if(code = 'P-01', mortgage_signals >= 2 AND has_mortgage IS NOT TRUE,
             investment_signals >= 2 AND has_investments IS NOT TRUE)
)
SELECT event_kind, event_id, customer_id, ts AS event_time,
       coalesce(string_agg(label, '|' ORDER BY label), '') AS detected_patterns,
       coalesce(is_cold_start, 1) AS is_cold_start, w180_slope, w90_slope, active_pattern
FROM fresh LEFT JOIN labels USING (event_kind, event_id) LEFT JOIN scoring_baselines USING (customer_id)
LEFT JOIN customers USING (customer_id) GROUP BY ALL
