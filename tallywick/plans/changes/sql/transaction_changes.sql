-- uses: judged_messages
-- The valid transaction messages, re-sent ones included, with typed columns.
SELECT message_id, op, lsn, ts_ms, make_timestamp(epoch_us(received_at)) AS received,
       record_key AS transaction_id, body ->> 'customer_id' AS customer_id, body ->> 'account_id' AS account_id,
       try_cast(body ->> 'amount' AS DECIMAL(15, 2)) AS amount, (amount * 100)::BIGINT AS cents,
       body ->> 'merchant_category' AS merchant_category, body ->> 'channel' AS channel,
       body ->> 'counterpart' AS counterpart, coalesce(counterpart, '') AS party,
       try_cast(body ->> 'transaction_date' AS TIMESTAMP) AS ts, ts::DATE AS day,
       DATE '1970-01-01' + try_cast(body ->> 'value_date' AS INT) AS value_date
FROM judged_messages WHERE status = 'ok' AND input_table = 'txn_messages'
