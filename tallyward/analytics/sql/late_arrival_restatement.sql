WITH added AS (
    SELECT datasource, report_month, strftime(load_date, '%Y-%m') AS load_month,
        CAST(date_diff('month', service_date, load_date) AS INTEGER) AS lag_months,
        count(*) AS transactions_added, sum(amount) AS billed_added
    FROM ${accepted_transactions} GROUP BY ALL
)
SELECT *, sum(billed_added) OVER (served ORDER BY load_month) AS billed_to_date,
    sum(transactions_added) OVER (served ORDER BY load_month) / sum(transactions_added) OVER served AS share_complete
FROM added
WINDOW served AS (PARTITION BY datasource, report_month)
