WITH delivered AS ${patient_rows},
known AS (
    SELECT * FROM delivered WHERE load_date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY datasource, patientid ORDER BY load_date DESC) = 1
)
SELECT datasource, patientid AS patient_id, firstname AS first_name, lastname AS last_name, date_of_birth,
    phonenumber AS phone_number, address, gender,
    (
        SELECT min(later.load_date) FROM delivered AS later
        WHERE later.datasource = known.datasource AND later.patientid = known.patientid
            AND later.load_date > known.load_date
            AND (later.firstname IS DISTINCT FROM known.firstname OR later.lastname IS DISTINCT FROM known.lastname
                OR later.date_of_birth IS DISTINCT FROM known.date_of_birth
                OR later.phonenumber IS DISTINCT FROM known.phonenumber
                OR later.address IS DISTINCT FROM known.address OR later.gender IS DISTINCT FROM known.gender)
    ) AS next_change_date
FROM known
