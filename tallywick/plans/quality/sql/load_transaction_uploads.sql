-- uses: check_domains
WITH screened AS (
    SELECT *, CASE
        WHEN upload_id IN (SELECT upload_id FROM check_domains) THEN 'invalid'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers)
          OR account_id NOT IN (SELECT account_id FROM accounts)
          OR (card_id NOT NULL AND card_id NOT IN (SELECT card_id FROM cards)) THEN 'orphan' END AS fault
    FROM txn_uploads
), judged AS (
    SELECT upload_id, CASE
        WHEN fault NOT NULL THEN fault
        WHEN transaction_id IN (SELECT transaction_id FROM bank_transactions) THEN 'duplicate'
        WHEN transaction_id NOT NULL
         AND upload_id > min(upload_id) OVER (PARTITION BY transaction_id, fault) THEN 'duplicate'
        ELSE 'accepted' END AS outcome
    FROM screened
)
SELECT j.upload_id, outcome, customer_id, try_cast(amount AS DECIMAL(15, 2)) AS amount,
       if(outcome = 'accepted', coalesce(currency, 'EUR'), NULL) AS currency,
       make_timestamp(epoch_us(try_cast(transaction_date AS TIMESTAMPTZ))) AS transaction_date,
       try_cast(value_date AS DATE) AS value_date,
       if(outcome = 'accepted', is_recurring IS NOT DISTINCT FROM 'true', NULL) AS is_recurring
FROM judged j LEFT JOIN txn_uploads u ON u.upload_id = j.upload_id AND outcome = 'accepted'
