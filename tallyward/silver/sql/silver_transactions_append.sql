SELECT prefix || transactionid AS transaction_id, transactionid AS src_transaction_id, prefix || deptid AS dept_id,
    prefix || providerid AS provider_id, prefix || claimid AS claim_id,
    replace(patientid, if(datasource = 'hospital_a', 'HOSP1', 'HOSP2'), prefix) AS patient_id,
    prefix || encounterid AS encounter_id, medicareid AS medicare_id, medicaidid AS medicaid_id, payorid AS payor_id,
    icdcode AS icd_code, CAST(procedurecode AS VARCHAR) AS procedure_code, visittype AS visit_type,
    lineofbusiness AS line_of_business, amounttype AS amount_type, amount, paidamount AS paid_amount, service_date,
    CAST(epoch_ms(visitdate) AS DATE) AS visit_date, CAST(epoch_ms(paiddate) AS DATE) AS paid_date,
    epoch_ms(insertdate) AS created_at, epoch_ms(modifieddate) AS updated_at, datasource AS _source_system,
    quarantined AS _is_quarantined, CAST(load_date AS TIMESTAMP) AS _silver_updated_at
FROM (SELECT *, if(datasource = 'hospital_a', 'HA-', 'HB-') AS prefix FROM ${first_transactions})
