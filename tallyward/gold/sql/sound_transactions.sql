-- The transactions that the marts count, each with its month and with its claim if that is known.
SELECT fact.*, strftime(fact.service_date, '%Y-%m') AS report_month,
    claim.src_claim_id AS known_claim, claim.claim_status, claim.claim_date, claim.claim_amount
FROM ${silver_transactions_append} AS fact
LEFT JOIN ${silver_claims_merge} AS claim USING (claim_id, _source_system)
WHERE NOT fact._is_quarantined
