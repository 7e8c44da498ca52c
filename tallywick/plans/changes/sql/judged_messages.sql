-- uses: mandatory_fields
-- Every change message with its envelope, its row and its status.
WITH parsed AS (
    SELECT input_table, message_id, received_at, raw_json,
           (CASE WHEN json_valid(raw_json) THEN raw_json END)::JSON AS doc
    FROM (SELECT 'txn_messages' AS input_table, * FROM txn_messages
          UNION ALL SELECT 'entity_changes', * FROM entity_changes)
), envelopes AS (
    SELECT *, doc ->> 'op' AS op, doc ->> '$.source.table' AS tbl,
           if(json_type(doc, '$.source.lsn') LIKE '%BIGINT', try_cast(doc ->> '$.source.lsn' AS BIGINT), NULL) AS lsn,
           if(json_type(doc, '$.ts_ms') LIKE '%BIGINT', try_cast(doc ->> 'ts_ms' AS BIGINT), NULL) AS ts_ms,
           json_extract(doc, if(op = 'd', '$.before', '$.after')) AS body,
           body ->> (CASE tbl WHEN 'bank_transactions' THEN 'transaction_id' WHEN 'accounts' THEN 'account_id'
                     WHEN 'cards' THEN 'card_id' WHEN 'loans' THEN 'loan_id' ELSE 'customer_id' END) AS record_key
    FROM parsed
), unreadable AS (
    SELECT DISTINCT input_table, message_id, true AS is_unreadable
    FROM (SELECT *, json_type(body, '$.' || name) AS kind, body ->> name AS given
          FROM envelopes JOIN mandatory_fields USING (tbl) WHERE op <> 'd')
    WHERE (CASE form
        WHEN 'text' THEN kind = 'VARCHAR'
        WHEN 'list' THEN kind = 'VARCHAR' AND json_valid(given) AND given LIKE '[%'
        WHEN 'number' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(given AS DECIMAL(15, 2)) NOT NULL
        WHEN 'integer' THEN kind IN ('BIGINT', 'UBIGINT')
        WHEN 'flag' THEN kind = 'BOOLEAN'
        ELSE regexp_full_match(given, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?Z')
             AND try_cast(given AS TIMESTAMP) NOT NULL
    END) IS NOT TRUE
)
SELECT *, CASE
    WHEN raw_json IS NULL THEN 'tombstone'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN (op IN ('r', 'c', 'u', 'd') AND lsn NOT NULL AND ts_ms NOT NULL) IS NOT TRUE THEN 'bad_envelope'
    WHEN if(input_table = 'txn_messages', tbl = 'bank_transactions',
            tbl IN ('customers', 'accounts', 'cards', 'loans', 'crm_profiles')) IS NOT TRUE THEN 'unlisted_table'
    WHEN record_key IS NULL OR is_unreadable THEN 'bad_row'
    ELSE 'ok' END AS status
FROM envelopes LEFT JOIN unreadable USING (input_table, message_id)
