SELECT c.customer_id, c.segment,
       (SELECT count(*) FROM accounts WHERE customer_id = c.customer_id) AS account_count,
       (SELECT count(*) FROM cards WHERE customer_id = c.customer_id) AS card_count,
       (SELECT count(*) FROM loans WHERE customer_id = c.customer_id) AS loan_count,
       (SELECT coalesce(sum(current_balance), 0) FROM accounts WHERE customer_id = c.customer_id) AS total_balance,
       (SELECT coalesce(sum(outstanding_balance), 0) FROM loans WHERE customer_id = c.customer_id)
           AS total_outstanding,
       (SELECT max(credit_line_usage_pct) FROM loans WHERE customer_id = c.customer_id) AS max_usage_pct,
       (SELECT max(days_past_due) FROM loans WHERE customer_id = c.customer_id) AS max_days_past_due,
       push_ignore_streak::INT AS push_ignore_streak, avg_session_duration_30d, days_since_last_contact
FROM customers c LEFT JOIN crm_profiles p ON p.customer_id = c.customer_id
