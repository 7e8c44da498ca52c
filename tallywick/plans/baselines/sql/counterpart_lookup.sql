-- uses: booked
WITH dated AS (
    SELECT *, date_trunc('month', day)::DATE - 1 AS as_of FROM booked
), profiles AS (
    SELECT customer_id, party, as_of, count(*) AS payment_count,
           (round_even(sum(cents) / count(*), 0) / 100)::DECIMAL(15, 2) AS amount_avg,
           count(DISTINCT date_trunc('month', day))::INT AS months_active, min(day) AS first_seen,
           max(day) AS last_seen
    FROM (SELECT DISTINCT customer_id, party, as_of FROM dated WHERE party <> '')
    JOIN booked USING (customer_id, party)
    WHERE day BETWEEN as_of - INTERVAL 12 MONTH AND as_of GROUP BY ALL
)
SELECT transaction_id, as_of, payment_count, amount_avg,
       CASE WHEN amount_avg > 0 THEN 'INBOUND' WHEN amount_avg <= 0 THEN 'OUTBOUND' END AS direction,
       months_active, first_seen, last_seen
FROM dated LEFT JOIN profiles USING (customer_id, party, as_of)
