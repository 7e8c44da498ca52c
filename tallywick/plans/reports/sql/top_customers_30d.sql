-- uses: customer_baseline
SELECT row_number() OVER (ORDER BY w30_sum DESC, customer_id)::INT AS position, customer_id, w30_sum, w30_count
FROM customer_baseline QUALIFY position <= 10
