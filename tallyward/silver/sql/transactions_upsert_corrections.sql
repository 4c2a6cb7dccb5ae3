WITH latest AS (
    SELECT *, count(DISTINCT load_date) OVER (PARTITION BY datasource, transactionid) AS version_count
    FROM billing_transactions
    QUALIFY row_number() OVER (PARTITION BY datasource, transactionid ORDER BY load_date DESC) = 1
)
SELECT datasource, transactionid, latest.amount, latest.paidamount AS paid_amount,
    CAST(epoch_ms(latest.paiddate) AS DATE) AS paid_date, epoch_ms(earliest.insertdate) AS created_at,
    earliest.load_date AS first_load_date, latest.load_date AS last_load_date, version_count,
    coalesce(latest.amount, 0) - coalesce(earliest.amount, 0) AS amount_change,
    coalesce(latest.paidamount, 0) - coalesce(earliest.paidamount, 0) AS paid_change
FROM latest JOIN ${first_transactions} AS earliest USING (datasource, transactionid)
