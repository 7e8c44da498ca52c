-- uses: entity_versions
WITH versions(source_table, record_key, last_lsn, op, customer_id, state, measure) AS (
    SELECT tbl, record_key, lsn, op, body ->> 'customer_id',
           body ->> (CASE tbl WHEN 'customers' THEN 'risk_class' WHEN 'crm_profiles' THEN 'preferred_channel'
                     ELSE 'status' END),
           (body ->> (CASE tbl WHEN 'customers' THEN 'clv_score' WHEN 'accounts' THEN 'current_balance'
                      WHEN 'cards' THEN 'plafond_used' WHEN 'loans' THEN 'outstanding_balance'
                      ELSE 'push_ignore_streak' END))::DECIMAL(15, 2)
    FROM entity_versions
    UNION ALL SELECT 'customers', customer_id, NULL, 'r', customer_id, risk_class, clv_score FROM customers
    UNION ALL SELECT 'accounts', account_id, NULL, 'r', customer_id, status, current_balance FROM accounts
    UNION ALL SELECT 'cards', card_id, NULL, 'r', customer_id, status, plafond_used FROM cards
    UNION ALL SELECT 'loans', loan_id, NULL, 'r', customer_id, status, outstanding_balance FROM loans
    UNION ALL SELECT 'crm_profiles', customer_id, NULL, 'r', customer_id, preferred_channel, push_ignore_streak
    FROM crm_profiles
)
SELECT * EXCLUDE (op) FROM versions
QUALIFY row_number() OVER (PARTITION BY source_table, record_key ORDER BY last_lsn DESC NULLS LAST) = 1
    AND op <> 'd'
