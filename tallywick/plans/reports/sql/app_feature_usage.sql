-- uses: app
SELECT customer_id, feature_category, count(*) AS event_count, round(avg(session_duration_s))::INT AS avg_duration_s,
       max(ts) AS last_at
FROM app GROUP BY ALL
