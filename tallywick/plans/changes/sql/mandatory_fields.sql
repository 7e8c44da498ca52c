-- The columns of each table that are never null, by their form in a message.
SELECT tbl, form, unnest(string_split(names, ' ')) AS name
FROM (VALUES
    ('bank_transactions', 'text', 'account_id customer_id currency merchant_category channel'),
    ('bank_transactions', 'number', 'amount'),
    ('bank_transactions', 'integer', 'value_date'),
    ('bank_transactions', 'time', 'transaction_date'),
    ('bank_transactions', 'flag', 'is_recurring'),
    ('customers', 'text', 'first_name last_name birth_place tax_code segment pattern_type'),
    ('customers', 'text', 'active_pattern risk_class'),
    ('customers', 'number', 'clv_score'),
    ('customers', 'integer', 'birth_date onboarding_date'),
    ('customers', 'time', 'created_at'),
    ('customers', 'flag', 'is_active'),
    ('accounts', 'text', 'customer_id account_type iban currency status'),
    ('accounts', 'number', 'current_balance overdraft_limit'),
    ('accounts', 'integer', 'opened_date'),
    ('accounts', 'time', 'updated_at'),
    ('cards', 'text', 'customer_id account_id card_type card_number status'),
    ('cards', 'number', 'plafond_used'),
    ('cards', 'integer', 'issued_date'),
    ('cards', 'time', 'updated_at'),
    ('loans', 'text', 'customer_id loan_type status collateral_type'),
    ('loans', 'number', 'principal_amount outstanding_balance interest_rate'),
    ('loans', 'integer', 'start_date days_past_due avg_payment_delay_days'),
    ('loans', 'time', 'updated_at'),
    ('crm_profiles', 'text', 'profile_id segment preferred_channel'),
    ('crm_profiles', 'list', 'products_held'),
    ('crm_profiles', 'number', 'clv_score churn_risk_score product_usage_score'),
    ('crm_profiles', 'integer', 'avg_session_duration_30d push_ignore_streak days_since_last_contact'),
    ('crm_profiles', 'time', 'updated_at'),
    ('crm_profiles', 'flag', 'has_mortgage has_investments push_opt_in')
) AS declared(tbl, form, names)
