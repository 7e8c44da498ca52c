-- uses: all_facts
-- Each refresh adds up all the facts that it knows.
WITH facts AS (
    SELECT *, greatest(time_bucket(INTERVAL 5 MINUTE, received) + INTERVAL 5 MINUTE, TIMESTAMP '2025-07-01') AS known_at
    FROM all_facts
), refreshes AS (
    SELECT DISTINCT customer_id, known_at AS computed_at,
           timezone('Europe/Rome', timezone('UTC', known_at))::DATE AS as_of
    FROM facts
), records AS (
    SELECT customer_id, computed_at, as_of, count(*) AS w365_count, sum(if(as_of - day <= 30, amount, 0)) AS w30_sum,
           sum(if(as_of - day <= 30 AND amount > 0 AND channel IN ('wire', 'instant'), amount, 0)) AS income,
           count(*) FILTER (as_of - day <= 90) AS w90_count, coalesce(min(amount) FILTER (as_of - day <= 90), 0) AS w90_min
    FROM refreshes JOIN facts USING (customer_id)
    WHERE known_at <= computed_at AND day <= as_of AND as_of < day + INTERVAL 15 MONTH
    GROUP BY ALL
)
SELECT message_id, transaction_id, f.customer_id, computed_at, as_of, coalesce(w365_count < 5, true)::INT AS is_cold_start,
       w365_count, w30_sum, income, w90_count, w90_min,
       if(w365_count >= 5 AND w90_min <> 0 AND amount < -1.5 * abs(w90_min), 'I-18', NULL) AS label
FROM (FROM facts WHERE message_id NOT NULL) f
ASOF LEFT JOIN records r ON f.customer_id = r.customer_id AND f.received >= r.computed_at
