WITH known AS (
    SELECT *, amount - coalesce(paidamount, 0) AS balance,
        CAST(DATE '2025-12-31' - CAST(epoch_ms(servicedate) AS DATE) AS INTEGER) AS age
    FROM billing_transactions WHERE load_date <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY datasource, transactionid ORDER BY load_date DESC) = 1
)
SELECT datasource, payorid,
    CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_bucket,
    count(*) AS open_transactions, sum(balance) AS outstanding_balance, max(age) AS max_age_days
FROM known
WHERE age >= 0 AND balance > 0.005
GROUP BY ALL
