-- uses: month_end_baselines
SELECT customer_id, as_of, is_cold_start, w365_count, w30_sum, w90_sum, w180_sum, income, w90_slope, w180_slope
FROM month_end_baselines
