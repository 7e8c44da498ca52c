-- uses: scored, wire_origin_30d
SELECT transaction_id, customer_id, amount, wires_30d, app_wires_30d, 'P-05' AS label
FROM scored JOIN wire_origin_30d USING (transaction_id, customer_id)
WHERE NOT from_app AND wires_30d >= 3 AND app_wires_30d >= 0.8 * wires_30d
