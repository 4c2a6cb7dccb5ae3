WITH source AS (
    SELECT * FROM billing_transactions
    QUALIFY row_number() OVER (PARTITION BY datasource, transactionid ORDER BY load_date DESC) = 1
)
SELECT datasource, * EXCLUDE (datasource, load_date) REPLACE (
    CAST(epoch_ms(visitdate) AS DATE) AS visitdate, CAST(epoch_ms(servicedate) AS DATE) AS servicedate,
    CAST(epoch_ms(paiddate) AS DATE) AS paiddate, CAST(epoch_ms(insertdate) AS DATE) AS insertdate,
    CAST(epoch_ms(modifieddate) AS DATE) AS modifieddate
)
FROM source
WHERE source.modifieddate * 1000 > (
    SELECT coalesce(max(epoch_us(load_timestamp)), epoch_us(TIMESTAMP '1900-01-01'))
    FROM audit_log WHERE data_source = datasource AND tablename = 'transactions'
)
