-- uses: booked, booked_tokens
SELECT customer_id, token AS counterpart_token, day, count(*) AS txn_count, sum(amount) AS amount_sum,
       min(amount) AS amount_min, max(amount) AS amount_max, avg(amount) AS amount_avg,
       stddev_pop(cents) / 100 AS amount_std,
       last(merchant_category ORDER BY us // 1000000, transaction_id) AS merchant_category,
       last(channel ORDER BY us // 1000000, transaction_id) AS channel
FROM booked JOIN booked_tokens USING (party) GROUP BY ALL
