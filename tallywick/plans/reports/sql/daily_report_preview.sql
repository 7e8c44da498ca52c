-- uses: booked
SELECT row_number() OVER (ORDER BY customer_id, day DESC)::INT AS position, customer_id, day,
       count(*) AS txn_count, sum(amount) AS amount_sum,
       (round_even(sum(cents) / count(*), 0) / 100)::DECIMAL(15, 2) AS amount_avg, max(amount) AS amount_max,
       (round_even(sqrt(count(*) * sum(cents::HUGEINT * cents) - sum(cents) * sum(cents)) / count(*), 0) / 100)
           ::DECIMAL(15, 2) AS amount_std,
       count(DISTINCT party) AS distinct_counterparts, count(DISTINCT merchant_category) AS category_count
FROM booked GROUP BY customer_id, day QUALIFY position <= 50
