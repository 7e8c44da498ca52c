-- uses: booked
SELECT customer_id, day, 'category' AS dimension, merchant_category AS entry, count(*) AS txn_count,
       sum(abs(amount)) AS abs_amount
FROM booked GROUP BY ALL
UNION ALL SELECT customer_id, day, 'channel', channel, count(*), NULL FROM booked GROUP BY customer_id, day, channel
