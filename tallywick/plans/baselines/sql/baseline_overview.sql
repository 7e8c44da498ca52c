-- uses: customer_baseline
SELECT customer_id, is_cold_start, w30_count, w30_sum, w30_avg, weekly_slope AS weekly_change, w90_count,
       w90_sum, month_6 - month_4 AS monthly_change, w365_count, w365_sum
FROM customer_baseline
