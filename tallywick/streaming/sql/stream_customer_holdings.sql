-- uses: entity_versions, booked
WITH versions(tbl, record_key, lsn, op, us, body) AS (
    SELECT * FROM entity_versions
    UNION ALL SELECT 'customers', customer_id, NULL, 'r', NULL, to_json(t) FROM customers t
    UNION ALL SELECT 'accounts', account_id, NULL, 'r', epoch_us(updated_at), to_json(t) FROM accounts t
    UNION ALL SELECT 'cards', card_id, NULL, 'r', NULL, to_json(t) FROM cards t
    UNION ALL SELECT 'loans', loan_id, NULL, 'r', NULL, to_json(t) FROM loans t
    UNION ALL SELECT 'crm_profiles', customer_id, NULL, 'r', NULL, to_json(t) FROM crm_profiles t
), standing AS (
    SELECT *, (body ->> 'card_type') = 'credit' AND (body ->> 'status') = 'active'
              AND (body ->> 'plafond_limit')::DECIMAL(10, 2) > 0 AS is_credit
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY tbl, record_key ORDER BY lsn DESC NULLS LAST) = 1 AND op <> 'd'
), moved AS (
    SELECT tbl, record_key, sum(amount) AS since
    FROM standing s JOIN booked t ON tbl = 'accounts' AND t.account_id = record_key AND t.us > s.us GROUP BY ALL
)
SELECT body ->> 'customer_id' AS customer_id, max(body ->> 'active_pattern') AS active_pattern,
       max((body ->> 'has_mortgage')::BOOLEAN) AS has_mortgage, count(*) FILTER (tbl = 'accounts') AS account_count,
       sum((body ->> 'current_balance')::DECIMAL(15, 2) + coalesce(since, 0)) AS balance,
       count(*) FILTER (is_credit) AS credit_cards,
       sum(if(is_credit, (body ->> 'plafond_limit')::DECIMAL(10, 2), 0)) AS card_limit,
       sum(if(is_credit, (body ->> 'plafond_used')::DECIMAL(10, 2), 0)) AS card_used,
       max((body ->> 'credit_line_usage_pct')::DECIMAL(5, 2)) AS max_usage_pct,
       max((body ->> 'days_past_due')::INT) AS max_days_past_due
FROM standing LEFT JOIN moved USING (tbl, record_key) GROUP BY ALL
