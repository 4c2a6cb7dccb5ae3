WITH denials AS (
    SELECT datasource, claimid, min(modified_date) AS denied_on FROM ${claim_rows}
    WHERE claimstatus IN ('Denied', 'Rejected') GROUP BY ALL
),
denied AS (
    SELECT *, claimstatus IN ('Approved', 'Paid') AS recovered
    FROM ${latest_claims} JOIN denials USING (datasource, claimid)
)
SELECT datasource, payorid, count(*) AS denied_claims, count(*) FILTER (recovered) AS recovered_claims,
    recovered_claims / denied_claims AS recovery_rate, sum(claimamount_value) AS denied_amount,
    sum(paidamount_value) FILTER (recovered) AS recovered_amount,
    avg(modified_date - denied_on) FILTER (recovered) AS avg_days_to_recover
FROM denied
GROUP BY datasource, payorid
