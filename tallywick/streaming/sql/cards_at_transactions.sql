-- uses: entities_at_events
-- For each new transaction, the active credit cards that its customer held at the time.
SELECT event_id AS transaction_id, record_key AS card_id, customer_id,
       (body ->> 'plafond_used')::DECIMAL(10, 2) AS plafond_used,
       (body ->> 'plafond_limit')::DECIMAL(10, 2) AS plafond_limit, lsn AS state_lsn
FROM entities_at_events
WHERE event_kind = 'txn' AND tbl = 'cards' AND (body ->> 'card_type') = 'credit' AND (body ->> 'status') = 'active'
  AND plafond_limit > 0
