WITH billed AS (
    SELECT datasource, claimid, count(*) AS lines, round(sum(amount), 2) AS billed_amount
    FROM ${accepted_transactions} GROUP BY ALL
)
SELECT datasource, claimid, coalesce(lines, 0) AS transaction_count, billed_amount, claimamount_value AS claim_amount,
    round(claim_amount - billed_amount, 2) AS difference,
    CASE WHEN recency IS NULL THEN 'NO_CLAIM' WHEN lines IS NULL THEN 'NO_TRANSACTIONS'
        WHEN claim_amount IS NULL THEN 'NO_AMOUNT' WHEN difference = 0 THEN 'MATCHED'
        ELSE 'AMOUNT_DIFFERS' END AS outcome
FROM billed FULL JOIN ${latest_claims} USING (datasource, claimid)
