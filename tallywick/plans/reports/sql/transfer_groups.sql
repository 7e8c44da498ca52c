WITH RECURSIVE transfers AS (
    SELECT t.customer_id AS one, a.customer_id AS other
    FROM bank_transactions t JOIN accounts a ON counterpart = iban AND t.customer_id <> a.customer_id
), links AS (
    SELECT DISTINCT unnest([one, other]) AS one, unnest([other, one]) AS other FROM transfers
), reachable(customer_id, member) AS (
    SELECT customer_id, customer_id
    FROM (SELECT customer_id FROM bank_transactions UNION SELECT customer_id FROM accounts)
    UNION SELECT customer_id, other FROM reachable JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = customer_id) AS link_count
FROM reachable GROUP BY customer_id
