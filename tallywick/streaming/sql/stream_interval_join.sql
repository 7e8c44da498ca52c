-- uses: txn_app_outcomes
SELECT * FROM txn_app_outcomes
