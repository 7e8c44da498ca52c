-- uses: booked
-- The baseline of each customer and month end. The buckets are in cents, oldest first.
WITH totals AS (
    SELECT customer_id, as_of, count(*) AS w365_count,
           [sum(if(age BETWEEN 151 AND 180, cents, 0)), sum(if(age BETWEEN 121 AND 150, cents, 0)),
            sum(if(age BETWEEN 91 AND 120, cents, 0)), sum(if(age BETWEEN 61 AND 90, cents, 0)),
            sum(if(age BETWEEN 31 AND 60, cents, 0)), sum(if(age <= 30, cents, 0))] AS b,
           sum(if(age <= 30, amount, 0)) AS w30_sum, sum(if(age <= 90, amount, 0)) AS w90_sum,
           sum(if(age <= 180, amount, 0)) AS w180_sum, coalesce(min(amount) FILTER (age <= 90), 0) AS w90_min,
           sum(if(age <= 30 AND amount > 0 AND channel IN ('wire', 'instant'), amount, 0)) AS income
    FROM (SELECT *, as_of - day AS age
          FROM booked JOIN (SELECT last_day(DATE '2024-02-01' + to_months(i::INT)) AS as_of FROM range(17) r(i))
              ON datediff('month', day, as_of) BETWEEN 0 AND 14)
    GROUP BY ALL
)
SELECT *, (w365_count < 5)::INT AS is_cold_start,
       (round_even((b[6] - b[4]) / 2, 0) / 100)::DECIMAL(20, 2) AS w90_slope,
       (round_even((5 * (b[6] - b[1]) + 3 * (b[5] - b[2]) + b[4] - b[3]) / 35, 0) / 100)::DECIMAL(20, 2)
           AS w180_slope
FROM totals
