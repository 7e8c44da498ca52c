-- uses: booked
WITH nights AS (
    SELECT n.customer_id, as_of, count(h.day) AS w365_count,
           sum((as_of - h.day <= 30)::INT * amount) AS w30_sum,
           sum((as_of - h.day <= 30 AND amount > 0 AND channel IN ('wire', 'instant'))::INT * amount) AS income,
           sum((as_of - h.day <= 90)::INT)::BIGINT AS w90_count,
           coalesce(min(amount) FILTER (as_of - h.day <= 90), min(amount * 0)) AS w90_min
    FROM (SELECT DISTINCT customer_id, day - 1 AS as_of FROM booked) n
    LEFT JOIN booked h ON h.customer_id = n.customer_id AND h.day <= as_of AND as_of < h.day + INTERVAL 15 MONTH
    GROUP BY ALL
)
SELECT transaction_id, t.customer_id, as_of, (w365_count < 5)::INT AS is_cold_start, w365_count, w30_sum, income,
       w90_count, w90_min
FROM booked t JOIN nights n ON n.customer_id = t.customer_id AND as_of = day - 1
