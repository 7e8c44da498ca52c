-- uses: scoring_baselines
-- The customers on the accumulation trend of P-01 or of P-04.
WITH trends AS (
    SELECT customer_id, 'P-01' AS code, w180_slope AS slope, income, 0.10 AS share, 3 AS allowed,
           array_to_string([(bucket < 70 * w180_slope)::INT FOR bucket IN b], '') AS weak
    FROM scoring_baselines WHERE is_cold_start = 0
    UNION ALL SELECT customer_id, 'P-04', w90_slope, income, 0.08, 1,
                     array_to_string([(bucket < 70 * w90_slope)::INT FOR bucket IN b[4:6]], '')
    FROM scoring_baselines WHERE is_cold_start = 0
)
SELECT customer_id, code, slope, income, length(replace(weak, '0', ''))::INT AS deviations
FROM trends WHERE income > 0 AND slope >= share * income AND deviations <= allowed AND weak NOT LIKE '%11%'
