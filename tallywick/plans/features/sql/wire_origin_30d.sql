-- uses: booked, last_app_event_asof
SELECT transaction_id, customer_id, coalesce(gap_us <= 30000000, false) AS from_app,
       count(*) OVER recent AS wires_30d, count(*) FILTER (gap_us <= 30000000) OVER recent AS app_wires_30d,
       app_wires_30d / wires_30d AS app_share
FROM booked JOIN last_app_event_asof USING (transaction_id, customer_id)
WHERE channel = 'wire' AND amount < 0
WINDOW recent AS (PARTITION BY customer_id ORDER BY ts RANGE INTERVAL 720 HOUR PRECEDING)
