-- uses: booked
SELECT transaction_id, customer_id, count(*) FILTER (amount < 0) OVER week AS debit_count,
       sum(if(amount < 0, -amount, 0)) OVER week AS spend_7d, spend_7d / 7 AS daily_spend
FROM booked WINDOW week AS (PARTITION BY customer_id ORDER BY ts RANGE INTERVAL 168 HOUR PRECEDING)
