WITH checked AS (
    SELECT file_name, claimid,
        unnest(['claimid', 'servicedate', 'claimdate', 'insertdate', 'modifieddate',
            'claimamount', 'paidamount', 'deductible', 'coinsurance', 'copay']) AS column_name,
        unnest([claimid, servicedate, claimdate, insertdate, modifieddate,
            claimamount, paidamount, deductible, coinsurance, copay]) AS bad_value,
        unnest([claimid IS NULL] || [day IS NULL FOR day IN [service_date, claim_date, insert_date, modified_date]] || [
            value IS NULL
            FOR value IN [claimamount_value, paidamount_value, deductible_value, coinsurance_value, copay_value]
        ]) AS has_no_value
    FROM ${claim_rows}
)
SELECT file_name, claimid, column_name, bad_value,
    CASE WHEN column_name = 'claimid' THEN 'MISSING_ID' WHEN column_name LIKE '%date' THEN 'BAD_DATE'
        ELSE 'BAD_AMOUNT' END AS problem,
    count(*) AS row_count
FROM checked
WHERE has_no_value AND (bad_value IS NOT NULL OR column_name = 'claimid')
GROUP BY ALL
