-- uses: booked, app
SELECT customer_id, count(*) FILTER (is_txn AND day BETWEEN '2024-03-01' AND '2025-05-31') AS history_count,
       (history_count < 5)::INT AS is_cold_start, count(*) FILTER (day >= '2025-06-01') AS new_events,
       new_events * is_cold_start AS gated_events,
       (list(day ORDER BY day) FILTER (is_txn AND day >= '2024-03-01'))[5] AS fifth_txn_day
FROM (SELECT customer_id, day, true AS is_txn FROM booked
      UNION ALL SELECT customer_id, ts::DATE, false FROM app
      UNION ALL SELECT customer_id, NULL, false FROM customers)
GROUP BY customer_id
