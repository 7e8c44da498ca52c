-- uses: booked
-- The transactions behind the baselines of 2025-06-30, with their age in days.
SELECT *, DATE '2025-06-30' - day AS age FROM booked WHERE day BETWEEN '2024-04-01' AND '2025-06-30'
