-- uses: app, entity_versions
WITH settings AS (
    FROM (SELECT customer_id, epoch_us(updated_at) AS us, 1 AS priority, NULL AS lsn,
                 push_ignore_streak::INT AS streak FROM crm_profiles
          UNION ALL SELECT record_key, us, 2, lsn, (body ->> 'push_ignore_streak')::INT
          FROM entity_versions WHERE tbl = 'crm_profiles'
          UNION ALL SELECT customer_id, us, 0, NULL, 0 FROM app WHERE is_push_opened)
    QUALIFY row_number() OVER (PARTITION BY customer_id, us ORDER BY priority DESC, lsn DESC) = 1
)
SELECT event_id, a.customer_id, streak, make_timestamp(s.us) AS set_at
FROM app a ASOF LEFT JOIN settings s ON s.customer_id = a.customer_id AND a.us >= s.us
