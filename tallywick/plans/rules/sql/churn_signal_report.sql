-- uses: app
WITH usage AS (
    SELECT customer_id, push_ignore_streak AS streak, avg_session_duration_30d AS usual,
           count(DISTINCT feature_category) AS categories, last(session_duration_s ORDER BY us, event_id) AS duration
    FROM crm_profiles LEFT JOIN app USING (customer_id) GROUP BY ALL
)
SELECT customer_id, 'feature_narrowing' AS signal, categories = 1 AS is_active, categories::DOUBLE AS signal_value
FROM usage
UNION ALL SELECT customer_id, 'push_ignore_streak', streak >= 3, streak FROM usage
UNION ALL SELECT customer_id, 'session_drop', coalesce(usual > 0 AND usual - duration > 0.3 * usual, false),
                 if(usual > 0, (usual - duration) / usual, NULL)
FROM usage
