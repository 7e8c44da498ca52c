-- uses: booked, scoring_baselines
-- The new transactions of customers past cold start, with their baseline.
SELECT * FROM booked JOIN scoring_baselines USING (customer_id) WHERE day > as_of AND is_cold_start = 0
