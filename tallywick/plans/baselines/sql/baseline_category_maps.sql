-- uses: aged
SELECT customer_id, 'category_amount_30d' AS map_name, merchant_category AS entry, sum(abs(amount)) AS entry_value
FROM aged WHERE age <= 30 GROUP BY ALL
UNION ALL SELECT customer_id, 'category_count_30d', merchant_category, count(*) FROM aged WHERE age <= 30 GROUP BY ALL
UNION ALL SELECT customer_id, 'channel_count_30d', channel, count(*) FROM aged WHERE age <= 30 GROUP BY ALL
UNION ALL SELECT customer_id, 'category_avg_90d', merchant_category,
                 (round_even(sum(abs(cents)) / count(*), 0) / 100)::DECIMAL(20, 2)
FROM aged WHERE age <= 90 GROUP BY ALL
