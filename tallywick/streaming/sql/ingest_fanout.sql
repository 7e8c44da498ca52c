-- uses: all_facts
SELECT customer_id, date_trunc('month', day)::DATE AS month, count(*) AS ledger_rows, sum(amount) AS ledger_sum,
       count(DISTINCT day) AS daily_rows, count(*) AS daily_count, sum(amount) AS daily_sum,
       count(DISTINCT (party, day)) FILTER (party <> '') AS counterpart_rows,
       count(*) FILTER (party <> '') AS counterpart_count, sum(if(party <> '', amount, 0)) AS counterpart_sum
FROM all_facts WHERE lsn NOT NULL GROUP BY ALL
