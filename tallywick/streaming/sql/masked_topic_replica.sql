-- uses: judged_messages, masking_pads
WITH versions(tbl, record_key, lsn, op, body) AS (
    SELECT tbl, record_key, lsn, op, body FROM judged_messages WHERE status = 'ok'
    UNION ALL SELECT 'customers', customer_id, NULL, 'r', to_json(t) FROM customers t
    UNION ALL SELECT 'accounts', account_id, NULL, 'r', to_json(t) FROM accounts t
    UNION ALL SELECT 'cards', card_id, NULL, 'r', to_json(t) FROM cards t
    UNION ALL SELECT 'loans', loan_id, NULL, 'r', to_json(t) FROM loans t
    UNION ALL SELECT 'crm_profiles', customer_id, NULL, 'r', to_json(t) FROM crm_profiles t
    UNION ALL SELECT 'bank_transactions', transaction_id, NULL, 'r', to_json(t) FROM bank_transactions t
    UNION ALL SELECT 'app_events', event_id, NULL, 'r', to_json(t) FROM app_events t
    UNION ALL SELECT 'market_data', record_id, NULL, 'r', to_json(t) FROM market_data t
), fields(tbl, masked, measured) AS (
    VALUES ('customers', 'tax_code', 'clv_score'), ('accounts', 'iban', 'current_balance'),
           ('cards', 'card_number', 'plafond_used'), ('loans', NULL, 'outstanding_balance'),
           ('crm_profiles', NULL, 'push_ignore_streak'), ('bank_transactions', 'counterpart', 'amount'),
           ('app_events', NULL, 'session_duration_s'), ('market_data', NULL, 'value')
), standing AS (
    SELECT *, body ->> masked AS secret, count(*) FILTER (op <> 'd') OVER (PARTITION BY tbl, record_key) AS sent
    FROM versions JOIN fields USING (tbl)
    QUALIFY row_number() OVER (PARTITION BY tbl, record_key ORDER BY lsn DESC NULLS LAST) = 1 AND op <> 'd'
)
SELECT tbl AS source_table, record_key, lsn AS last_lsn, body ->> 'customer_id' AS customer_id,
       if(secret = '', '', sha256(outer_pad || unhex(sha256(inner_pad || encode(secret))))) AS token,
       (body ->> measured)::DECIMAL(20, 5) AS measure, if(tbl = 'bank_transactions', sent, NULL) AS ledger_rows
FROM standing, masking_pads
