-- uses: booked, app, wire_origin_30d
WITH money AS (
    SELECT customer_id, last_txn_at,
           sum(if(amount < 0 AND ts >= last_txn_at - INTERVAL 168 HOUR, -amount, 0)) AS spend,
           count(from_app) FILTER (ts >= last_txn_at - INTERVAL 720 HOUR) AS wires,
           count(*) FILTER (from_app AND ts >= last_txn_at - INTERVAL 720 HOUR) AS app_wires
    FROM (SELECT *, max(ts) OVER (PARTITION BY customer_id) AS last_txn_at FROM booked)
    LEFT JOIN wire_origin_30d USING (transaction_id, customer_id) GROUP BY customer_id, last_txn_at
), usage AS (
    SELECT customer_id, max(ts) AS last_app_at, bool_and(feature_category = 'essential') AS only_essential,
           max(us) FILTER (is_push_opened) AS opened_us
    FROM app GROUP BY ALL
), balances AS (
    SELECT customer_id, sum(current_balance + (
        SELECT coalesce(sum(amount), 0) FROM booked t
        WHERE t.account_id = a.account_id AND t.customer_id = a.customer_id AND transaction_date > updated_at
    )) AS balance
    FROM accounts a GROUP BY customer_id
)
SELECT customer_id, last_txn_at, last_app_at, coalesce(spend, 0) AS spend_7d, coalesce(wires, 0) AS wires_30d,
       coalesce(app_wires, 0) AS app_wires_30d, balance, coalesce(only_essential, false) AS narrowing,
       if(opened_us > epoch_us(updated_at), 0, push_ignore_streak)::INT AS push_streak
FROM money FULL JOIN usage USING (customer_id) LEFT JOIN balances USING (customer_id)
LEFT JOIN crm_profiles USING (customer_id)
