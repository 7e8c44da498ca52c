-- uses: booked, entity_versions
WITH snapshots AS (
    FROM (SELECT account_id, epoch_us(updated_at) AS us, NULL AS lsn, current_balance FROM accounts
          UNION ALL SELECT record_key, us, lsn, (body ->> 'current_balance')::DECIMAL(15, 2)
          FROM entity_versions WHERE tbl = 'accounts' AND op <> 'd')
    QUALIFY row_number() OVER (PARTITION BY account_id, us ORDER BY lsn DESC NULLS LAST) = 1
)
SELECT transaction_id, t.account_id, make_timestamp(s.us) AS snapshot_at,
       current_balance + sum(amount) OVER (PARTITION BY t.account_id, s.us ORDER BY t.us, transaction_id) AS balance
FROM booked t ASOF LEFT JOIN snapshots s ON s.account_id = t.account_id AND t.us > s.us
