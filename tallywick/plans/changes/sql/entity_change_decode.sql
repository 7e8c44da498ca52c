-- uses: entity_versions
SELECT tbl AS source_table, record_key, lsn, op, make_timestamp(us) AS valid_from,
       make_timestamp(lead(us) OVER (PARTITION BY tbl, record_key ORDER BY lsn)) AS valid_to,
       kept ->> 'customer_id' AS customer_id,
       (kept ->> (CASE tbl WHEN 'accounts' THEN 'current_balance' WHEN 'cards' THEN 'plafond_limit'
                  WHEN 'loans' THEN 'outstanding_balance' ELSE 'clv_score' END))::DECIMAL(15, 2) AS amount,
       DATE '1970-01-01' + (kept ->> (CASE tbl WHEN 'customers' THEN 'onboarding_date'
           WHEN 'accounts' THEN 'opened_date' WHEN 'cards' THEN 'issued_date' WHEN 'loans' THEN 'start_date'
           ELSE 'last_contact_date' END))::INT AS since_date,
       json_array_length(kept ->> 'products_held')::INT AS product_count
FROM (SELECT *, if(op = 'd', NULL, body) AS kept FROM entity_versions)
