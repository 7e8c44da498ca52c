WITH links(child_table, child_key, column_name, missing_value) AS (
    SELECT 'accounts', account_id, 'customer_id', customer_id FROM accounts
    UNION SELECT 'cards', card_id, 'customer_id', customer_id FROM cards
    UNION SELECT 'cards', card_id, 'account_id', account_id FROM cards
    UNION SELECT 'loans', loan_id, 'customer_id', customer_id FROM loans
    UNION SELECT 'crm_profiles', customer_id, 'customer_id', customer_id FROM crm_profiles
    UNION SELECT 'app_events', event_id, 'customer_id', customer_id FROM app_events
    UNION SELECT 'bank_transactions', transaction_id, 'customer_id', customer_id FROM bank_transactions
    UNION SELECT 'bank_transactions', transaction_id, 'account_id', account_id FROM bank_transactions
    UNION SELECT 'bank_transactions', transaction_id, 'card_id', card_id FROM bank_transactions
), known(column_name, missing_value) AS (
    SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'account_id', account_id FROM accounts
    UNION ALL SELECT 'card_id', card_id FROM cards
)
SELECT * FROM links ANTI JOIN known USING (column_name, missing_value) WHERE missing_value NOT NULL
