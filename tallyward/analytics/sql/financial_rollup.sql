SELECT datasource, lineofbusiness, report_month, count(*) AS transaction_count, sum(amount) AS total_billed,
    sum(paidamount) AS total_revenue, count(DISTINCT (datasource, patientid)) AS patient_count,
    count(DISTINCT (datasource, encounterid)) AS encounter_count
FROM ${accepted_transactions}
GROUP BY CUBE (datasource, lineofbusiness, report_month)
HAVING count(*) > 0
