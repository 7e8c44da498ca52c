-- uses: booked
SELECT customer_id, date_trunc('month', day)::DATE AS month, sum(amount) AS net_flow, count(*) AS txn_count
FROM booked GROUP BY ALL
