WITH held(table_name, column_name, key_value, content) AS (
    SELECT 'customers', 'customer_id', customer_id, to_json(t) FROM customers t
    UNION ALL SELECT 'customers', 'tax_code', tax_code, to_json(t) FROM customers t
    UNION ALL SELECT 'accounts', 'account_id', account_id, to_json(t) FROM accounts t
    UNION ALL SELECT 'accounts', 'iban', iban, to_json(t) FROM accounts t
    UNION ALL SELECT 'cards', 'card_id', card_id, to_json(t) FROM cards t
    UNION ALL SELECT 'cards', 'card_number', card_number, to_json(t) FROM cards t
    UNION ALL SELECT 'loans', 'loan_id', loan_id, to_json(t) FROM loans t
    UNION ALL SELECT 'crm_profiles', 'customer_id', customer_id, to_json(t) FROM crm_profiles t
    UNION ALL SELECT 'crm_profiles', 'profile_id', profile_id, to_json(t) FROM crm_profiles t
    UNION ALL SELECT 'bank_transactions', 'transaction_id', transaction_id, to_json(t) FROM bank_transactions t
    UNION ALL SELECT 'app_events', 'event_id', event_id, to_json(t) FROM app_events t
    UNION ALL SELECT 'market_data', 'record_id', record_id, to_json(t) FROM market_data t
    UNION ALL SELECT 'txn_uploads', 'transaction_id', transaction_id, to_json(t)
    FROM (SELECT * EXCLUDE (upload_id) FROM txn_uploads) t
)
SELECT table_name, column_name, key_value, count(*) AS row_count, count(DISTINCT content) AS variant_count
FROM held WHERE key_value NOT NULL GROUP BY ALL HAVING row_count > 1
