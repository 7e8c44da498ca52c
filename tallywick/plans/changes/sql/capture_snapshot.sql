-- uses: masking_pads
WITH source_rows(tbl, domain, record_key, secret, fields) AS (
    SELECT 'customers', 'core', customer_id, tax_code, json_keys(to_json(t)) FROM customers t
    UNION SELECT 'accounts', 'core', account_id, iban, json_keys(to_json(t)) FROM accounts t
    UNION SELECT 'cards', 'core', card_id, card_number, json_keys(to_json(t)) FROM cards t
    UNION SELECT 'loans', 'core', loan_id, NULL, json_keys(to_json(t)) FROM loans t
    UNION SELECT 'bank_transactions', 'core', transaction_id, counterpart, json_keys(to_json(t))
    FROM bank_transactions t
    UNION SELECT 'crm_profiles', 'crm', customer_id, NULL, json_keys(to_json(t)) FROM crm_profiles t
    UNION SELECT 'app_events', 'digital', event_id, NULL, json_keys(to_json(t)) FROM app_events t
    UNION SELECT 'market_data', 'market', record_id, NULL, json_keys(to_json(t)) FROM market_data t
)
SELECT 'bank.main.' || tbl AS topic, record_key, domain, 'r' AS op,
       if(secret = '', '', sha256(outer_pad || unhex(sha256(inner_pad || encode(secret))))) AS token,
       array_to_string(list_sort([name FOR name IN fields IF name NOT IN
           ('first_name', 'last_name', 'birth_date', 'birth_place', 'description', 'pattern_phase')]), ',')
           AS after_fields
FROM source_rows, masking_pads
