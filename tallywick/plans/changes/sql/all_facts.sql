-- uses: booked, transaction_changes, masking_pads
-- Exported transactions and every message but deletes. Only the latter have an lsn.
SELECT facts.*, if(party = '', '', sha256(outer_pad || unhex(sha256(inner_pad || encode(party))))) AS token
FROM (SELECT * FROM transaction_changes WHERE op <> 'd' UNION ALL BY NAME SELECT * FROM booked) AS facts,
     masking_pads
