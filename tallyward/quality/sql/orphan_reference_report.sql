WITH checked AS (
    SELECT datasource,
        unnest(['patientid', 'providerid', 'deptid', 'encounterid', 'claimid', 'procedurecode']) AS column_name,
        unnest([patientid, if(datasource = 'hospital_a', 'H1-', 'H2-') || providerid, deptid, encounterid, claimid,
            CAST(procedurecode AS VARCHAR)]) AS value
    FROM ${first_transactions}
),
targets (datasource, column_name, value) AS (
    SELECT datasource, 'patientid', patientid FROM ${patient_rows}
    UNION SELECT datasource, 'providerid', providerid FROM providers
    UNION SELECT datasource, 'deptid', deptid FROM departments
    UNION SELECT datasource, 'encounterid', encounterid FROM encounters
    UNION SELECT datasource, 'claimid', claimid FROM ${claim_rows}
    UNION SELECT unnest(['hospital_a', 'hospital_b']), 'procedurecode', cpt_codes FROM cpt_catalog
)
SELECT datasource, column_name, count(*) AS transaction_count, count(*) - count(checked.value) AS null_count,
    count(checked.value) FILTER (targets.value IS NULL) AS orphan_count,
    count(DISTINCT checked.value) FILTER (targets.value IS NULL) AS orphan_ids
FROM checked LEFT JOIN targets USING (datasource, column_name, value)
GROUP BY ALL
