SELECT dept_id, dept_name, report_month, _source_system, count(DISTINCT patient_id) AS patient_volume,
    count(DISTINCT encounter_id) AS total_encounters, sum(paid_amount) AS total_revenue
FROM ${sound_transactions} LEFT JOIN ${department_names} USING (dept_id, _source_system)
GROUP BY ALL
