-- uses: booked
SELECT transaction_id, customer_id, counterpart, row_number() OVER series = 1 AS is_new,
       lag(ts) OVER series AS previous_at
FROM booked WHERE party <> ''
WINDOW series AS (PARTITION BY customer_id, party ORDER BY us, transaction_id)
