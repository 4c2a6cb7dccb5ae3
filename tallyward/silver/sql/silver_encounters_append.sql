SELECT prefix || encounterid AS encounter_id, encounterid AS src_encounter_id,
    replace(patientid, if(datasource = 'hospital_a', 'HOSP1', 'HOSP2'), prefix) AS patient_id,
    prefix || departmentid AS dept_id, prefix || providerid AS provider_id, encountertype AS encounter_type,
    encounter_date, CAST(procedurecode AS VARCHAR) AS procedure_code, epoch_ms(inserteddate) AS created_at,
    quarantined AS _is_quarantined, datasource AS _source_system, CAST(load_date AS TIMESTAMP) AS _silver_updated_at
FROM (SELECT *, if(datasource = 'hospital_a', 'HA-', 'HB-') AS prefix FROM ${first_encounters})
