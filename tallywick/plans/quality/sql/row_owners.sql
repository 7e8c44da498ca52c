-- The customer of every row of the tables that have one.
SELECT 'customers' AS table_name, customer_id FROM customers
UNION ALL SELECT 'accounts', customer_id FROM accounts
UNION ALL SELECT 'cards', customer_id FROM cards
UNION ALL SELECT 'loans', customer_id FROM loans
UNION ALL SELECT 'crm_profiles', customer_id FROM crm_profiles
UNION ALL SELECT 'bank_transactions', customer_id FROM bank_transactions
UNION ALL SELECT 'app_events', customer_id FROM app_events
-- One row without a customer keeps an empty table visible.
UNION ALL SELECT unnest(['customers', 'accounts', 'cards', 'loans', 'crm_profiles', 'bank_transactions',
                         'app_events']), NULL
