WITH attributes AS (
    SELECT datasource, patientid AS patient_id, load_date,
        unnest(['first_name', 'last_name', 'middle_name', 'ssn', 'phone_number', 'gender', 'date_of_birth', 'address'])
            AS attribute_name,
        unnest([firstname, lastname, middlename, sha256(ssn), phonenumber, gender,
            strftime(date_of_birth, '%Y-%m-%d'), address]) AS new_value
    FROM (SELECT DISTINCT * FROM ${patient_rows})
)
SELECT datasource, patient_id, load_date, attribute_name, lag(new_value) OVER timeline AS old_value, new_value
FROM attributes
WINDOW timeline AS (PARTITION BY datasource, patient_id, attribute_name ORDER BY load_date)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
