SELECT * FROM ${ranked_claim_rows} WHERE recency = 1 AND claimid IS NOT NULL
