-- uses: transaction_changes
SELECT DISTINCT transaction_id, lsn, op, make_timestamp(ts_ms * 1000) AS committed_at, customer_id, amount,
       ts AS transaction_date
FROM transaction_changes
