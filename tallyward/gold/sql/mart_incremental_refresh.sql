SELECT datasource, deptid, report_month, count(DISTINCT patientid) AS patient_volume,
    count(DISTINCT encounterid) AS total_encounters, sum(paidamount) AS total_revenue,
    max(max(load_date)) OVER (PARTITION BY datasource, report_month) >= DATE '2025-10-01' AS refreshed
FROM ${accepted_transactions}
GROUP BY datasource, deptid, report_month
