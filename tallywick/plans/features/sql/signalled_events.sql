-- uses: booked, app
-- Every event with its time and the customer's product signals of the last 30 days.
SELECT event_kind, event_id, customer_id, ts, us, count(*) FILTER (mortgage) OVER recent AS mortgage_signals,
       count(*) FILTER (investment) OVER recent AS investment_signals
FROM (SELECT 'txn' AS event_kind, transaction_id AS event_id, customer_id, ts, us, false AS mortgage,
             merchant_category = 'investment' AS investment FROM booked
      UNION ALL SELECT 'app', event_id, customer_id, ts, us, screen_name LIKE 'mutui/%',
                       screen_name LIKE 'investimenti/%' FROM app)
WINDOW recent AS (PARTITION BY customer_id ORDER BY ts RANGE INTERVAL 720 HOUR PRECEDING)
