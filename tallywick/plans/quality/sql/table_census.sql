-- uses: row_owners
SELECT table_name, count(customer_id) AS row_count, count(*) FILTER (segment = 'pmi') AS chosen_rows
FROM row_owners LEFT JOIN customers USING (customer_id) GROUP BY ALL
UNION ALL SELECT 'market_data', count(*), NULL FROM market_data
