-- The distinct rows of the incrementally loaded tables, each with the watermark in force on its load date.
WITH deliveries AS (
    SELECT 'transactions' AS tablename, datasource, transactionid AS record_id, load_date,
        epoch_ms(modifieddate) AS modified_at
    FROM billing_transactions
    UNION SELECT 'encounters', datasource, encounterid, load_date, epoch_ms(modifieddate) FROM encounters
    UNION SELECT 'patients', datasource, patientid, load_date, epoch_ms(modifieddate) FROM ${patient_rows}
)
SELECT *, (
    SELECT coalesce(max(loaded_at), TIMESTAMP '1900-01-01') FROM ${audited_loads} AS audit
    WHERE data_source = datasource AND audit.tablename = deliveries.tablename AND load_day < load_date
) AS last_watermark
FROM deliveries
