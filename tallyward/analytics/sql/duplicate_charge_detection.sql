SELECT datasource, patientid, service_date, procedurecode, amount, count(*) AS charge_count,
    first(transactionid ORDER BY load_date, transactionid) AS first_transactionid,
    amount * (count(*) - 1) AS excess_amount
FROM ${accepted_transactions}
WHERE amount > 0
GROUP BY datasource, patientid, service_date, procedurecode, amount
HAVING count(*) > 1
