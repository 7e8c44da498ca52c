-- uses: app
SELECT event_id, customer_id, count(*) FILTER (feature_category = 'essential') OVER so_far AS essential_count,
       count(*) FILTER (feature_category <> 'essential') OVER so_far AS other_count,
       essential_count > 0 AND other_count = 0 AS narrowing,
       if(avg_session_duration_30d > 0, 1 - session_duration_s / avg_session_duration_30d, NULL) AS session_drop
FROM app LEFT JOIN crm_profiles USING (customer_id)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY us)
