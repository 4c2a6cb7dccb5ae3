-- Each transaction as first loaded, with its service date and whether a required column is null.
SELECT *,
    CAST(epoch_ms(servicedate) AS DATE) AS service_date,
    encounterid IS NULL OR patientid IS NULL OR providerid IS NULL OR deptid IS NULL
        OR visitdate IS NULL OR servicedate IS NULL OR visittype IS NULL OR amount IS NULL
        OR amounttype IS NULL OR claimid IS NULL OR payorid IS NULL OR procedurecode IS NULL
        OR icdcode IS NULL OR lineofbusiness IS NULL OR medicaidid IS NULL OR medicareid IS NULL AS quarantined
FROM billing_transactions
QUALIFY row_number() OVER (PARTITION BY datasource, transactionid ORDER BY load_date) = 1
