SELECT * FROM ${patient_rows}
QUALIFY row_number() OVER (PARTITION BY datasource, patientid ORDER BY load_date DESC) = 1
