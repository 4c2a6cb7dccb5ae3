WITH visits AS (
    SELECT *, min(encounter_date) OVER (PARTITION BY datasource, patientid) AS first_date,
        strftime(first_date, '%Y-%m') AS cohort_month
    FROM ${accepted_encounters}
),
cohorts AS (SELECT datasource, cohort_month, count(DISTINCT patientid) AS cohort_size FROM visits GROUP BY ALL)
SELECT datasource, cohort_month, CAST(date_diff('month', first_date, encounter_date) AS INTEGER) AS months_later,
    cohort_size, count(DISTINCT patientid) AS active_patients, active_patients / cohort_size AS retention
FROM visits JOIN cohorts USING (datasource, cohort_month)
GROUP BY datasource, cohort_month, months_later, cohort_size
