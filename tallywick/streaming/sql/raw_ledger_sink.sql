-- uses: all_facts
SELECT message_id, customer_id, transaction_id, amount, merchant_category AS merchant_cat, channel,
       token AS counterpart_token, date_trunc('second', ts) AS transaction_date,
       date_trunc('second', received) AS ingested_at, (year(day) * 100 + month(day))::INT AS month
FROM all_facts WHERE lsn NOT NULL
