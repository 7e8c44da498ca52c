-- uses: month_end_baselines
-- The baselines that events are scored against.
SELECT * FROM month_end_baselines WHERE as_of = '2025-05-31'
