-- uses: booked, app
SELECT transaction_id, event_id, coalesce(t.customer_id, a.customer_id) AS customer_id,
       CASE WHEN event_id IS NULL THEN 'txnOnly' WHEN transaction_id IS NULL THEN 'appOnly' ELSE 'joined' END
           AS match_kind,
       a.us - t.us AS gap_us
FROM booked t FULL JOIN app a ON a.customer_id = t.customer_id AND a.us BETWEEN t.us - 5000000 AND t.us + 5000000
