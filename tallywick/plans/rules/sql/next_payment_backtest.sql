-- uses: booked, dated_profiles
SELECT p.customer_id, p.party AS counterpart, expected_next, min(day) AS actual_next,
       (min(day) - expected_next)::INT AS error_days
FROM dated_profiles p LEFT JOIN booked t ON t.customer_id = p.customer_id AND t.party = p.party AND day > as_of
WHERE as_of = '2025-05-31' AND p.is_recurring GROUP BY p.customer_id, p.party, expected_next
