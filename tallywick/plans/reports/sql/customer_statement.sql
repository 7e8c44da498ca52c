-- uses: booked
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS line_no,
       transaction_id, ts AS transaction_date, amount, merchant_category, channel, counterpart
FROM booked
