-- uses: booked, app, entity_versions
WITH entries(customer_id, event_time, kind, ref_id, detail, amount, lsn) AS (
    SELECT customer_id, ts, 'txn', transaction_id, merchant_category, amount, NULL FROM booked
    UNION ALL SELECT customer_id, ts, 'app', event_id, screen_name, NULL, NULL FROM app
    UNION ALL SELECT body ->> 'customer_id', make_timestamp(us), tbl, record_key, op, NULL, lsn FROM entity_versions
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY event_time, kind, ref_id, lsn) AS seq,
       event_time, kind, ref_id, detail, amount
FROM entries WHERE customer_id NOT NULL
