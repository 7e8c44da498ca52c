-- The exported transactions with their time in microseconds, UTC day, cents and counterpart text.
SELECT *, epoch_us(transaction_date) AS us, make_timestamp(us) AS ts, ts::DATE AS day,
       (amount * 100)::BIGINT AS cents, coalesce(counterpart, '') AS party
FROM bank_transactions
