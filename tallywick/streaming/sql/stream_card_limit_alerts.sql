-- uses: cards_at_transactions
SELECT * FROM cards_at_transactions WHERE plafond_used > 0.8 * plafond_limit
