-- uses: booked, transaction_changes
SELECT transaction_id, customer_id, account_id, amount, merchant_category, channel, counterpart,
       ts AS transaction_date, value_date, lsn AS last_lsn
FROM (SELECT * FROM transaction_changes UNION ALL BY NAME SELECT *, 'r' AS op FROM booked)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY lsn DESC NULLS LAST) = 1 AND op <> 'd'
