-- uses: scored_app_events
SELECT event_id, customer_id, narrowing,
       push_ignore_streak >= 3 AND coalesce(opened_us <= epoch_us(updated_at), true) AS ignores_push,
       avg_session_duration_30d > 0 AND session_duration_s < 0.7 * avg_session_duration_30d AS short_session,
       'P-03-PHASE1' AS label
FROM scored_app_events JOIN crm_profiles USING (customer_id)
WHERE narrowing::INT + ignores_push::INT + short_session::INT >= 2
