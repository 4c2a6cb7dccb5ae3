WITH judged (table_name, datasource, load_date, fails) AS (
    SELECT 'departments', datasource, load_date, deptid || name IS NULL FROM departments
    UNION ALL
    SELECT 'providers', datasource, load_date, firstname || lastname || specialization || deptid || npi IS NULL
    FROM providers
    UNION ALL
    SELECT 'patients', datasource, load_date, firstname || lastname || gender || dob IS NULL FROM ${patient_rows}
    UNION ALL
    SELECT 'encounters', datasource, load_date,
        patientid || encounterdate || encountertype || providerid || departmentid || procedurecode IS NULL
    FROM encounters
    UNION ALL
    SELECT 'transactions', datasource, load_date,
        encounterid || patientid || providerid || deptid || visitdate || servicedate || visittype || amount
            || amounttype
            || claimid || payorid || procedurecode || icdcode || lineofbusiness || medicaidid || medicareid IS NULL
    FROM billing_transactions
    UNION ALL
    SELECT 'claims', datasource, load_date, claimid IS NULL FROM ${claim_rows}
    UNION ALL
    SELECT 'cpt_codes', 'shared', load_date,
        procedure_code_category || cpt_codes || procedure_code_descriptions || code_status IS NULL
    FROM ${cpt_rows}
)
SELECT table_name, datasource, strftime(load_date, '%Y-%m') AS load_month, count(*) AS row_count,
    count(*) FILTER (fails) AS quarantined_rows, count(*) FILTER (fails) / count(*) AS quarantine_rate
FROM judged
GROUP BY ALL
