-- uses: scoring_baselines
SELECT loan_id, customer_id, segment, credit_line_usage_pct AS usage_pct, days_past_due,
       CASE WHEN days_past_due = 0 THEN 'P-02-PHASE1'
            WHEN days_past_due > 0 AND is_cold_start = 0 THEN 'P-02-PHASE2' END AS label
FROM loans LEFT JOIN customers USING (customer_id) LEFT JOIN scoring_baselines USING (customer_id)
WHERE credit_line_usage_pct >= 70 AND label NOT NULL
