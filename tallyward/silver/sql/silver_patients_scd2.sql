WITH hashed AS (
    SELECT DISTINCT *, sha256(concat(
        ssn, '|', strftime(date_of_birth, '%Y-%m-%d'), '|', firstname, '|', lastname, '|', middlename, '|',
        phonenumber, '|', address, '|', gender
    )) AS _row_hash
    FROM ${patient_rows}
),
opening AS (
    SELECT *, CAST(load_date AS TIMESTAMP) AS effective_from FROM hashed
    QUALIFY _row_hash IS DISTINCT FROM lag(_row_hash) OVER (PARTITION BY datasource, patientid ORDER BY load_date)
)
SELECT sha256(concat(datasource, '|', epoch_us(effective_from), '|', patientid)) AS patient_sk,
    if(datasource = 'hospital_a', replace(patientid, 'HOSP1', 'HA-'), replace(patientid, 'HOSP2', 'HB-')) AS patient_id,
    patientid AS src_patient_id, sha256(coalesce(ssn, '')) AS ssn_hash, date_of_birth, firstname AS first_name,
    lastname AS last_name, middlename AS middle_name, phonenumber AS phone_number, address, gender,
    epoch_ms(modifieddate) AS updated_at, datasource AS _source_system, _row_hash,
    dob IS NULL OR firstname IS NULL OR lastname IS NULL OR gender IS NULL AS _is_quarantined,
    lead(effective_from) OVER versions IS NULL AS is_current,
    effective_from, lead(effective_from) OVER versions AS effective_to
FROM opening
WINDOW versions AS (PARTITION BY datasource, patientid ORDER BY load_date)
