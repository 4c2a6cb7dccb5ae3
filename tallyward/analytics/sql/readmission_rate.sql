WITH admissions AS (SELECT * FROM ${accepted_encounters} WHERE lower(trim(encountertype, ' ')) = 'inpatient'),
followed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM admissions AS later
        WHERE later.datasource = stay.datasource AND later.patientid = stay.patientid
            AND later.encounter_date - stay.encounter_date BETWEEN 1 AND 30
    ) AS readmitted
    FROM admissions AS stay
)
SELECT datasource, departmentid, strftime(encounter_date, '%Y-%m') AS report_month, count(*) AS admission_count,
    count(*) FILTER (readmitted) AS readmitted_count, count(*) FILTER (readmitted) / count(*) AS readmission_rate
FROM followed
GROUP BY ALL
