SELECT 'CUSTOMER' AS entity, customer_id AS entity_id, customer_id, segment AS fact_a, active_pattern AS fact_b
FROM customers
UNION ALL SELECT 'ACCOUNT', account_id, customer_id, 'balance', current_balance::VARCHAR FROM accounts
UNION ALL SELECT 'CRM', customer_id, customer_id, 'has_mortgage', has_mortgage::VARCHAR FROM crm_profiles
UNION ALL SELECT 'LOAN', loan_id, customer_id, loan_type, days_past_due::VARCHAR FROM loans
