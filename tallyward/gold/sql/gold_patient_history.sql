WITH people AS (
    SELECT * FROM ${silver_patients_scd2} WHERE is_current AND NOT _is_quarantined
    QUALIFY row_number() OVER (PARTITION BY patient_id, _source_system ORDER BY src_patient_id) = 1
),
visits AS (
    SELECT encounter_id, _source_system, encounter_date, encounter_type
    FROM ${silver_encounters_append} WHERE NOT _is_quarantined
),
codes AS (SELECT *, cpt_codes AS procedure_code FROM ${silver_cpt_merge} WHERE NOT _is_quarantined)
SELECT patient_id, ssn_hash, date_of_birth, first_name AS patient_first_name, last_name AS patient_last_name,
    first_name || ' ' || last_name AS patient_full_name, phone_number, gender, address,
    encounter_id, encounter_date, encounter_type, transaction_id, service_date, visit_type, visit_date, icd_code,
    line_of_business, procedure_code, procedure_code_category, procedure_code_descriptions AS procedure_description,
    claim_id, claim_status, claim_date, amount_type, amount AS transaction_amount, paid_amount, claim_amount,
    _source_system
FROM ${sound_transactions}
LEFT JOIN people USING (patient_id, _source_system)
LEFT JOIN visits USING (encounter_id, _source_system)
LEFT JOIN codes USING (procedure_code)
