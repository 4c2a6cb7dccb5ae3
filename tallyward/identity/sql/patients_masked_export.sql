SELECT sha256('demo-salt|' || datasource || '|' || patientid) AS patient_token, datasource,
    sha256('demo-salt|' || nullif(regexp_replace(ssn, '[^0-9]', '', 'g'), '')) AS ssn_token,
    CAST(year(date_of_birth) AS INTEGER) AS birth_year, gender
FROM ${current_patients}
