-- uses: booked
WITH stored_rows(table_name, day, amount, stays) AS (
    SELECT 'ledger', day, amount, date_trunc('second', ts) + INTERVAL 14 DAY > '2025-07-10 12:00:00' FROM booked
    UNION ALL SELECT 'daily', day, sum(amount), day + INTERVAL 15 MONTH > '2025-07-10'
    FROM booked GROUP BY customer_id, day
    UNION ALL SELECT 'counterpart_daily', day, sum(amount), day + INTERVAL 15 MONTH > '2025-07-10'
    FROM booked WHERE party <> '' GROUP BY customer_id, party, day
)
SELECT table_name, date_trunc('month', day)::DATE AS month, count(*) AS rows_before,
       count(*) FILTER (stays) AS rows_after, sum(if(stays, amount, 0)) AS amount_after
FROM stored_rows GROUP BY ALL
