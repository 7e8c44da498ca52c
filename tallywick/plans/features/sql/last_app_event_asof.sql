-- uses: booked, app
SELECT transaction_id, t.customer_id, event_id AS last_event_id, a.ts AS last_app_at, screen_name AS last_screen,
       t.us - a.us AS gap_us
FROM booked t
ASOF LEFT JOIN (FROM app QUALIFY event_id = max(event_id) OVER (PARTITION BY customer_id, us)) a
    ON a.customer_id = t.customer_id AND t.us >= a.us
