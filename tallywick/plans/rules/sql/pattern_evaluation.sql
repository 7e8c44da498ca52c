-- uses: pattern_real_estate, pattern_business_stress, pattern_pre_churn, pattern_investment
WITH flagged AS (
    SELECT 'P-01' AS code, customer_id, true AS hit FROM pattern_real_estate WHERE fired_events > 0
    UNION SELECT 'P-02', customer_id, true FROM pattern_business_stress
    UNION SELECT 'P-03', customer_id, true FROM pattern_pre_churn
    UNION SELECT 'P-04', customer_id, true FROM pattern_investment WHERE fired_events > 0
), aims(code, aim) AS (
    VALUES ('P-01', 'real_estate'), ('P-02', 'pmi_deterioration'), ('P-03', 'pre_churn'),
           ('P-04', 'investment_opportunity')
)
SELECT code, aim AS pattern_type, count(*) FILTER (hit AND c.pattern_type = aim) AS true_pos,
       count(*) FILTER (hit AND c.pattern_type <> aim) AS false_pos,
       count(*) FILTER (hit IS NULL AND c.pattern_type = aim) AS false_neg,
       count(*) FILTER (hit IS NULL AND c.pattern_type <> aim) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM aims LEFT JOIN customers c ON true LEFT JOIN flagged USING (code, customer_id) GROUP BY code, aim
