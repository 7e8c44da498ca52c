-- uses: entity_versions, signalled_events
-- For each new event, the rows of its customer's entities as they stood at its time.
WITH versions AS (
    SELECT *, body ->> 'customer_id' AS owner FROM (
        SELECT tbl, record_key, lsn, op, us, body, us AS updated_us FROM entity_versions
        UNION ALL SELECT 'customers', customer_id, NULL, 'r', 0, to_json(t), NULL FROM customers t
        UNION ALL SELECT 'cards', card_id, NULL, 'r', 0, to_json(t), NULL FROM cards t
        UNION ALL SELECT 'loans', loan_id, NULL, 'r', 0, to_json(t), NULL FROM loans t
        UNION ALL SELECT 'crm_profiles', customer_id, NULL, 'r', 0, to_json(t), epoch_us(updated_at)
        FROM crm_profiles t
    ) WHERE tbl <> 'accounts'
)
SELECT event_kind, event_id, customer_id, v.tbl, v.record_key, lsn, updated_us, body
FROM (FROM signalled_events WHERE ts >= '2025-06-01') e
JOIN (SELECT DISTINCT owner AS customer_id, tbl, record_key FROM versions) held USING (customer_id)
JOIN versions v ON v.tbl = held.tbl AND v.record_key = held.record_key AND v.us <= e.us
QUALIFY row_number() OVER (PARTITION BY event_kind, event_id, v.tbl, v.record_key ORDER BY lsn DESC NULLS LAST) = 1
    AND op <> 'd' AND owner = customer_id
