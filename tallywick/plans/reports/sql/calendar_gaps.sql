-- uses: booked, history_coverage
WITH missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY customer_id ORDER BY day)::INT AS island
    FROM (SELECT customer_id, first_day + unnest(range(days_expected))::INT AS day FROM history_coverage)
    ANTI JOIN booked USING (customer_id, day)
)
SELECT customer_id, day, min(day) OVER gap AS gap_start, (count(*) OVER gap)::INT AS gap_days
FROM missing WINDOW gap AS (PARTITION BY customer_id, island)
