-- uses: all_facts
WITH timed AS (
    SELECT *, (SELECT make_timestamp(epoch_us(max(received_at))) FROM txn_messages) AS clock FROM all_facts
), rolled AS (
    FROM timed WHERE (day + INTERVAL 15 MONTH > clock::DATE) IS NOT FALSE
)
SELECT 'ledger' AS table_name, day, count(*) AS row_count, count(*) AS fact_count, sum(amount) AS amount_sum
FROM timed WHERE (date_trunc('second', ts) + INTERVAL 14 DAY > clock) IS NOT FALSE GROUP BY day
UNION ALL SELECT 'daily', day, count(DISTINCT customer_id), count(*), sum(amount) FROM rolled GROUP BY day
UNION ALL SELECT 'counterpart_daily', day, count(DISTINCT (customer_id, party)), count(*), sum(amount)
FROM rolled WHERE party <> '' GROUP BY day
