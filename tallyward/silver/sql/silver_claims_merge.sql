WITH ranked AS ${ranked_claim_rows},
runs AS (
    SELECT *, TIMESTAMP '2025-10-01' AS run_time FROM ranked WHERE load_date < DATE '2025-10-01'
    QUALIFY recency = min(recency) OVER (PARTITION BY datasource, claimid)
    UNION ALL
    SELECT *, TIMESTAMP '2026-01-01' FROM ranked WHERE recency = 1
),
merged AS (
    SELECT *, if(datasource = 'hospital_a', 'HA-', 'HB-') AS prefix,
        if(claimid IS NULL, insert_date, first_value(insert_date) OVER by_run) AS created
    FROM runs
    WINDOW by_run AS (PARTITION BY datasource, claimid ORDER BY run_time)
    QUALIFY claimid IS NULL OR lead(run_time) OVER by_run IS NULL
)
SELECT prefix || claimid AS claim_id, claimid AS src_claim_id, prefix || transactionid AS transaction_id,
    CASE WHEN starts_with(patientid, 'HOSP1') THEN replace(patientid, 'HOSP1', 'HA-')
        WHEN starts_with(patientid, 'HOSP2') THEN replace(patientid, 'HOSP2', 'HB-') ELSE patientid END AS patient_id,
    prefix || encounterid AS encounter_id, prefix || providerid AS provider_id, prefix || deptid AS dept_id,
    service_date, claim_date, payorid AS payor_id, claimamount_value AS claim_amount, paidamount_value AS paid_amount,
    claimstatus AS claim_status, payortype AS payor_type,
    deductible_value AS deductible, coinsurance_value AS coinsurance, copay_value AS copay,
    CAST(created AS TIMESTAMP) AS created_at, CAST(modified_date AS TIMESTAMP) AS updated_at,
    datasource AS _source_system, run_time AS _silver_updated_at, claimid IS NULL AS _is_quarantined
FROM merged
