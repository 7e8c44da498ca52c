-- uses: aged
WITH windows AS (
    SELECT customer_id, span, count(x) AS n, coalesce(sum(x), 0) * 0.01 AS total,
           (round_even(sum(x) / count(x), 0) / 100)::DECIMAL(15, 2) AS mean,
           coalesce(min(x), 0) * 0.01 AS low, coalesce(max(x), 0) * 0.01 AS high,
           (round_even(sqrt(count(x) * sum(x::HUGEINT * x) - sum(x) * sum(x)) / count(x), 0) / 100)
               ::DECIMAL(15, 2) AS std
    FROM (SELECT customer_id, span, if(age <= span, cents, NULL) AS x FROM aged, unnest([30, 90, 999]) AS s(span))
    GROUP BY ALL
), buckets AS (
    SELECT customer_id, count(*) FILTER (age <= 180) AS w180_count, sum(if(age <= 180, amount, 0)) AS w180_sum,
           sum(if(age BETWEEN 22 AND 30, amount, 0)) AS week_1, sum(if(age BETWEEN 15 AND 21, amount, 0)) AS week_2,
           sum(if(age BETWEEN 8 AND 14, amount, 0)) AS week_3, sum(if(age <= 7, amount, 0)) AS week_4,
           sum(if(age BETWEEN 151 AND 180, amount, 0)) AS month_1,
           sum(if(age BETWEEN 121 AND 150, amount, 0)) AS month_2,
           sum(if(age BETWEEN 91 AND 120, amount, 0)) AS month_3,
           sum(if(age BETWEEN 61 AND 90, amount, 0)) AS month_4,
           sum(if(age BETWEEN 31 AND 60, amount, 0)) AS month_5, sum(if(age <= 30, amount, 0)) AS month_6,
           sum(if(age <= 30 AND amount > 0 AND channel IN ('wire', 'instant'), amount, 0)) AS income,
           count(DISTINCT party) FILTER (age <= 30) AS distinct_counterparts,
           count(DISTINCT party) FILTER (party <> '' AND day >= '2024-06-30') AS profile_count
    FROM aged GROUP BY ALL
)
SELECT customer_id, (y.n < 5)::INT AS is_cold_start,
       m.n AS w30_count, m.total AS w30_sum, m.mean AS w30_avg, m.low AS w30_min, m.high AS w30_max, m.std AS w30_std,
       q.n AS w90_count, q.total AS w90_sum, q.mean AS w90_avg, q.low AS w90_min, q.high AS w90_max, q.std AS w90_std,
       w180_count, w180_sum, y.n AS w365_count, y.total AS w365_sum, y.mean AS w365_avg, y.low AS w365_min,
       y.high AS w365_max, y.std AS w365_std, week_1, week_2, week_3, week_4, week_4 - week_1 AS weekly_slope,
       month_1, month_2, month_3, month_4, month_5, month_6,
       (round_even(((month_6 - month_4) * 100)::BIGINT / 2, 0) / 100)::DECIMAL(20, 2) AS w90_slope,
       (round_even(((5 * (month_6 - month_1) + 3 * (month_5 - month_2) + month_4 - month_3) * 100)::BIGINT / 35, 0)
           / 100)::DECIMAL(20, 2) AS w180_slope,
       income, distinct_counterparts, profile_count
FROM buckets
JOIN (FROM windows WHERE span = 30) m USING (customer_id)
JOIN (FROM windows WHERE span = 90) q USING (customer_id)
JOIN (FROM windows WHERE span = 999) y USING (customer_id)
