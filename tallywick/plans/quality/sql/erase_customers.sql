-- uses: row_owners
SELECT table_name, count(customer_id) AS rows_before, count(*) FILTER (NOT is_active) AS rows_erased,
       count(customer_id) FILTER (is_active IS NOT FALSE) AS rows_after,
       count(DISTINCT customer_id) FILTER (is_active IS NOT FALSE) AS customers_after
FROM row_owners LEFT JOIN customers USING (customer_id) GROUP BY ALL
