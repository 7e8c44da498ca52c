-- uses: scored, dated_profiles
-- The scored transactions whose counterpart has a profile.
SELECT transaction_id, amount, day, p.* FROM scored JOIN dated_profiles p USING (customer_id, party, as_of)
