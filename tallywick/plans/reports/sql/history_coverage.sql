-- uses: booked
SELECT customer_id, count(DISTINCT day) AS days_present, min(day) AS first_day, max(day) AS last_day,
       last_day - first_day + 1 AS days_expected, days_present / days_expected AS coverage
FROM booked GROUP BY customer_id
