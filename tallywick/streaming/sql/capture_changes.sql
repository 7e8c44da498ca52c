-- uses: judged_messages, masking_pads
SELECT 'bank.main.' || tbl AS topic, message_id, if(tbl = 'crm_profiles', 'crm', 'core') AS domain, record_key,
       op, lsn, if(secret = '', '', sha256(outer_pad || unhex(sha256(inner_pad || encode(secret))))) AS token,
       array_to_string(list_sort([name FOR name IN json_keys(kept) IF name NOT IN
           ('first_name', 'last_name', 'birth_date', 'birth_place', 'description', 'pattern_phase')]), ',')
           AS after_fields
FROM (SELECT *, if(op = 'd', NULL, body) AS kept,
             coalesce(kept ->> 'iban', kept ->> 'tax_code', kept ->> 'counterpart', kept ->> 'card_number') AS secret
      FROM judged_messages WHERE status = 'ok'), masking_pads
