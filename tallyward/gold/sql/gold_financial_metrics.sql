WITH figures AS (
    SELECT report_month, _source_system, line_of_business, sum(paid_amount) AS total_revenue,
        sum(amount) AS total_billed, sum(amount) - sum(paid_amount) AS outstanding_balance,
        count(DISTINCT known_claim) AS total_claims,
        count(DISTINCT known_claim) FILTER (claim_status = 'Approved') AS successful_claims
    FROM ${sound_transactions}
    GROUP BY ALL
)
SELECT *, successful_claims / nullif(total_claims, 0) * 100 AS claim_success_rate FROM figures
