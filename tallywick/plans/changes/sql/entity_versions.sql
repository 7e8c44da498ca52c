-- uses: judged_messages
-- Each valid entity change once.
SELECT DISTINCT tbl, record_key, lsn, op, ts_ms * 1000 AS us, body
FROM judged_messages WHERE status = 'ok' AND input_table = 'entity_changes'
