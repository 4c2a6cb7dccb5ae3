-- The patient rows of both hospitals under hospital A's column names.
SELECT *, CAST(epoch_ms(dob) AS DATE) AS date_of_birth
FROM (
    SELECT 'hospital_a' AS datasource, patientid, firstname, lastname, middlename,
        ssn, phonenumber, gender, dob, address, modifieddate, load_date
    FROM patients_a
    UNION ALL
    SELECT 'hospital_b', id, f_name, l_name, m_name, ssn, phonenumber, gender, dob, address, modifieddate, load_date
    FROM patients_b
)
