-- uses: booked
SELECT customer_id, day, count(*) AS txn_count, sum(amount) AS amount_sum, min(amount) AS amount_min,
       max(amount) AS amount_max, avg(amount) AS amount_avg, stddev_pop(cents) / 100 AS amount_std,
       sum(if(amount > 0 AND channel IN ('wire', 'instant'), amount, 0)) AS income,
       count(DISTINCT party) AS distinct_counterparts
FROM booked GROUP BY ALL
