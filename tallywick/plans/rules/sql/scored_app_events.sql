-- uses: app, engagement_signals, scoring_baselines
-- The new app events of customers past cold start, with the time of the last opened push.
SELECT event_id, customer_id, session_duration_s, narrowing, opened_us
FROM (SELECT *, max(us) FILTER (is_push_opened) OVER (PARTITION BY customer_id ORDER BY us) AS opened_us FROM app)
JOIN engagement_signals USING (event_id, customer_id) JOIN scoring_baselines USING (customer_id)
WHERE ts::DATE > as_of AND is_cold_start = 0
