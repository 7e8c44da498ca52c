-- uses: saving_trends, signalled_events
SELECT customer_id, slope, income, deviations, count(ts) AS fired_events, min(ts) AS first_fired_at
FROM saving_trends LEFT JOIN (
    SELECT customer_id, ts FROM signalled_events LEFT JOIN crm_profiles USING (customer_id)
    WHERE ts >= '2025-06-01' AND investment_signals >= 2 AND has_investments IS NOT TRUE
) USING (customer_id)
WHERE code = 'P-04' GROUP BY ALL
