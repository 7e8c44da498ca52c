-- uses: booked, counterpart_lookup
WITH trials AS (
    SELECT date_trunc('month', day)::DATE AS month, code, threshold_pct, customer_id,
           if(code IN ('I-01', 'I-03'), abs(amount) * 100 > abs(amount_avg) * (100 + threshold_pct),
              abs(amount) * 100 < abs(amount_avg) * (100 - threshold_pct)) AS alert
    FROM booked JOIN counterpart_lookup USING (transaction_id), unnest([10, 20, 30, 50]) AS p(threshold_pct),
         unnest(['I-01', 'I-02', 'I-03', 'I-04']) AS c(code)
    WHERE payment_count >= 6
      AND if(code IN ('I-01', 'I-02'), amount < 0 AND amount_avg <= 0, amount > 0 AND amount_avg > 0)
)
SELECT month, code, threshold_pct, count(*) AS eligible, count(*) FILTER (alert) AS alerts,
       count(DISTINCT customer_id) FILTER (alert) AS customers_alerted
FROM trials GROUP BY ALL
