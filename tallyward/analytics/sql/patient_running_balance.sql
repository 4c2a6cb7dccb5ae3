SELECT datasource, transactionid, patientid, service_date, row_number() OVER statement AS line_number,
    round(amount - coalesce(paidamount, 0), 2) AS open_amount,
    round(sum(open_amount) OVER statement, 2) AS running_balance,
    CAST(service_date - lag(service_date) OVER statement AS INTEGER) AS days_since_previous
FROM ${accepted_transactions}
WINDOW statement AS (PARTITION BY datasource, patientid ORDER BY service_date, transactionid)
