-- uses: masking_pads
-- The token of each counterpart of the exported transactions.
SELECT party, sha256(outer_pad || unhex(sha256(inner_pad || encode(party)))) AS token
FROM (SELECT DISTINCT counterpart AS party FROM bank_transactions WHERE counterpart <> ''), masking_pads
