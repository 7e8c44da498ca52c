-- uses: transaction_changes
SELECT time_bucket(INTERVAL 5 MINUTE, received) AS round_start, customer_id, count(*) AS fact_count,
       min(day) AS oldest_day, max(day) AS newest_day
FROM transaction_changes WHERE op <> 'd' GROUP BY ALL
