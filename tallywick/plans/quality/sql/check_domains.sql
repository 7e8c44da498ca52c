WITH cells AS (
    SELECT * FROM txn_uploads UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS(* EXCLUDE (upload_id))))
)
SELECT upload_id, column_name, CASE
    WHEN given IS NULL THEN if(column_name IN ('account_id', 'customer_id', 'amount', 'merchant_category',
                                               'channel', 'transaction_date', 'value_date'), 'not_null', NULL)
    WHEN ends_with(column_name, '_id')
        AND NOT regexp_full_match(given, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
        THEN 'format'
    WHEN column_name = 'amount' AND NOT regexp_full_match(given, '-?\d+(\.\d+)?') THEN 'format'
    WHEN column_name = 'amount' AND (abs(try_cast(given AS DECIMAL(38, 2))) < 1e13) IS NOT TRUE THEN 'precision'
    WHEN column_name = 'transaction_date' AND NOT (try_cast(given AS TIMESTAMPTZ) NOT NULL
        AND regexp_full_match(given, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{6})?(Z|[+-]\d\d:\d\d)'))
        THEN 'format'
    WHEN column_name = 'value_date'
        AND NOT (regexp_full_match(given, '\d{4}-\d\d-\d\d') AND try_cast(given AS DATE) NOT NULL) THEN 'format'
    WHEN column_name = 'is_recurring' AND given NOT IN ('true', 'false') THEN 'format'
    WHEN column_name = 'channel' AND given NOT IN ('wire', 'pos', 'atm', 'online', 'sepa_dd', 'instant')
        THEN 'enum'
    WHEN length(given) > CASE column_name WHEN 'currency' THEN 3 WHEN 'merchant_category' THEN 50
        WHEN 'pattern_phase' THEN 50 WHEN 'counterpart' THEN 64 END THEN 'length'
    END AS rule
FROM cells WHERE rule NOT NULL
