-- uses: booked
-- Every transaction is placed in its spans and buckets at each run and at the one before it.
WITH runs(n, as_of, computed_at) AS (
    VALUES (0, DATE '2025-06-30', NULL), (1, DATE '2025-07-01', TIMESTAMP '2025-06-30 22:30:00'),
           (2, DATE '2025-07-02', TIMESTAMP '2025-07-01 22:30:00'),
           (3, DATE '2025-10-26', TIMESTAMP '2025-10-26 22:30:00'),
           (4, DATE '2026-03-30', TIMESTAMP '2026-03-29 22:30:00')
), placed AS (
    SELECT *, as_of - day AS age, day <= as_of AND as_of < day + INTERVAL 15 MONTH AS is_used,
           is_used AND day >= as_of - INTERVAL 12 MONTH AS is_profiled,
           CASE WHEN age < 0 THEN 0 WHEN age <= 7 THEN 4 WHEN age <= 14 THEN 3 WHEN age <= 21 THEN 2
                WHEN age <= 30 THEN 1 ELSE 0 END AS week,
           if(age BETWEEN 0 AND 180, 6 - greatest(age - 1, 0) // 30, 0) AS month
    FROM booked, runs
), moved AS (
    SELECT *, (is_used, is_profiled, week, month)
              <> lag((is_used, is_profiled, week, month)) OVER (PARTITION BY transaction_id ORDER BY n) AS has_moved
    FROM placed
)
SELECT as_of, customer_id, computed_at, (count(*) FILTER (is_used) < 5)::INT AS is_cold_start,
       count(*) FILTER (month = 6) AS w30_count, sum(if(month = 6, amount, 0)) AS w30_sum,
       coalesce(min(amount) FILTER (month >= 4), 0) AS w90_min, sum(if(month > 0, amount, 0)) AS w180_sum,
       count(*) FILTER (is_used) AS w365_count, sum(if(is_used, amount, 0)) AS w365_sum,
       sum(CASE week WHEN 4 THEN amount WHEN 1 THEN -amount ELSE 0 END) AS weekly_slope,
       (round_even(sum(if(month >= 4, (month - 5) * cents, 0)) / 2, 0) / 100)::DECIMAL(20, 2) AS w90_slope,
       (round_even(sum(if(month > 0, (2 * month - 7) * cents, 0)) / 35, 0) / 100)::DECIMAL(20, 2) AS w180_slope,
       sum(if(month = 6 AND amount > 0 AND channel IN ('wire', 'instant'), amount, 0)) AS income,
       count(DISTINCT party) FILTER (is_profiled AND party <> '') AS profile_count
FROM moved WHERE n > 0 GROUP BY as_of, customer_id, computed_at HAVING bool_or(has_moved)
