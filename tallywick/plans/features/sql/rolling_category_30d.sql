-- uses: booked
SELECT transaction_id, customer_id, merchant_category, count(*) OVER recent AS count_30d,
       sum(abs(amount)) OVER recent AS amount_30d
FROM booked
WINDOW recent AS (PARTITION BY customer_id, merchant_category ORDER BY ts RANGE INTERVAL 720 HOUR PRECEDING)
