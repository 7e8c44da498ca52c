-- uses: judged_messages
WITH delivered(feed, item, number, arrived, own) AS (
    SELECT 'app_deliveries', event_id, delivery_id, epoch_us(received_at), epoch_us(event_timestamp)
    FROM app_deliveries
    UNION ALL
    SELECT input_table, concat_ws('/', tbl, lsn, record_key), message_id, epoch_us(received_at),
           if(tbl = 'bank_transactions' AND op <> 'd',
              epoch_us(try_cast(body ->> 'transaction_date' AS TIMESTAMP)), ts_ms * 1000)
    FROM judged_messages WHERE status = 'ok'
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY feed, item) - 1 AS again FROM delivered
    QUALIFY row_number() OVER (PARTITION BY feed, item ORDER BY arrived, number) = 1
), raced AS (
    SELECT *, max(own) OVER (PARTITION BY feed ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
    FROM firsts
)
SELECT feed, make_timestamp(arrived)::DATE AS day, delay_s, count(*) AS items, sum(again) AS repeats,
       count(*) FILTER (own > arrived) AS early, count(*) FILTER (arrived - own > delay_s * 1000000::BIGINT) AS late,
       count(*) FILTER (top - own > delay_s * 1000000::BIGINT) AS overtaken
FROM raced, (VALUES (10), (30), (300), (3600), (86400), (604800)) AS delays(delay_s)
GROUP BY ALL
