SELECT datasource, payorid, count(*) AS claim_count, count(*) FILTER (claimstatus = 'Approved') AS approved_count,
    count(*) FILTER (claimstatus IN ('Denied', 'Rejected')) AS denied_count,
    approved_count / claim_count * 100 AS success_rate,
    sum(paidamount_value) FILTER (claimamount_value > 0)
        / sum(claimamount_value) FILTER (claimamount_value > 0 AND paidamount_value IS NOT NULL) AS paid_ratio,
    median(modified_date - claim_date) FILTER (claimstatus = 'Approved') AS median_days_to_approval
FROM ${latest_claims}
GROUP BY datasource, payorid
