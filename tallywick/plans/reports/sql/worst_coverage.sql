-- uses: history_coverage
SELECT row_number() OVER (ORDER BY coverage, customer_id)::INT AS position, *
FROM history_coverage QUALIFY position <= 20
