-- Claim rows numbered from the latest of each claim.
SELECT *, row_number() OVER (
    PARTITION BY datasource, claimid
    ORDER BY modified_date DESC NULLS LAST, transactionid DESC NULLS LAST, patientid DESC NULLS LAST,
        encounterid DESC NULLS LAST, providerid DESC NULLS LAST, deptid DESC NULLS LAST, servicedate DESC NULLS LAST,
        claimdate DESC NULLS LAST, payorid DESC NULLS LAST, claimamount DESC NULLS LAST, paidamount DESC NULLS LAST,
        claimstatus DESC NULLS LAST, payortype DESC NULLS LAST, deductible DESC NULLS LAST,
        coinsurance DESC NULLS LAST, copay DESC NULLS LAST, insertdate DESC NULLS LAST, modifieddate DESC NULLS LAST
) AS recency
FROM ${claim_rows}
