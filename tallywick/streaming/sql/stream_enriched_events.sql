-- uses: transaction_labels, entities_at_events, cards_at_transactions, rolling_spend_7d, scored_app_events
-- uses: saving_trends, signalled_events, scoring_baselines
WITH fresh AS (
    SELECT e.*, coalesce(is_cold_start, 1) AS is_cold_start, w180_slope, w90_slope,
           c.body ->> 'active_pattern' AS active_pattern, p.body AS crm, p.updated_us
    FROM (FROM signalled_events WHERE ts >= '2025-06-01') e LEFT JOIN scoring_baselines USING (customer_id)
    LEFT JOIN (FROM entities_at_events WHERE tbl = 'customers') c USING (event_kind, event_id)
    LEFT JOIN (FROM entities_at_events WHERE tbl = 'crm_profiles') p USING (event_kind, event_id)
), held_cards AS (
    FROM cards_at_transactions JOIN rolling_spend_7d USING (transaction_id, customer_id)
    JOIN scoring_baselines USING (customer_id) WHERE is_cold_start = 0
), labels AS (
    FROM transaction_labels
    UNION SELECT 'txn', transaction_id, 'I-16:' || card_id FROM held_cards WHERE plafond_used > 0.8 * plafond_limit
    UNION SELECT 'txn', transaction_id, 'I-17:' || card_id || ':'
        || floor(((plafond_limit - plafond_used) * 700)::BIGINT / (spend_7d * 100)::BIGINT)::BIGINT || 'd'
    FROM held_cards WHERE spend_7d > 0 AND (plafond_limit - plafond_used) * 7 <= 4 * spend_7d
    UNION SELECT event_kind, event_id, if(overdue = 0, 'P-02-PHASE1', 'P-02-PHASE2')
    FROM fresh JOIN (
        SELECT event_kind, event_id, (body ->> 'days_past_due')::INT AS overdue FROM entities_at_events
        WHERE tbl = 'loans' AND (body ->> 'credit_line_usage_pct')::DECIMAL(5, 2) >= 70
    ) USING (event_kind, event_id)
    WHERE overdue = 0 OR (overdue > 0 AND is_cold_start = 0)
    UNION SELECT event_kind, event_id, 'P-03-PHASE1'
    FROM fresh JOIN scored_app_events USING (event_id)
    WHERE event_kind = 'app' AND narrowing::INT
        + ((crm ->> 'push_ignore_streak')::INT >= 3 AND coalesce(opened_us <= updated_us, true))::INT
        + (session_duration_s < 0.7 * (crm ->> 'avg_session_duration_30d')::INT)::INT >= 2
    UNION SELECT event_kind, event_id, code FROM fresh JOIN saving_trends USING (customer_id)
    WHERE if(code = 'P-01', mortgage_signals >= 2 AND (crm ->> 'has_mortgage') IS DISTINCT FROM 'true',
             investment_signals >= 2 AND (crm ->> 'has_investments') IS DISTINCT FROM 'true')
)
SELECT event_kind, event_id, customer_id, ts AS event_time,
       coalesce(string_agg(label, '|' ORDER BY label), '') AS detected_patterns, is_cold_start, w180_slope,
       w90_slope, active_pattern
FROM fresh LEFT JOIN labels USING (event_kind, event_id) GROUP BY ALL
