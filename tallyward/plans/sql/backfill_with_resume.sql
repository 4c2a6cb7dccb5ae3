WITH delivered AS (
    SELECT 'providers' AS table_name, datasource, load_date FROM providers
    UNION ALL SELECT 'patients', datasource, load_date FROM ${patient_rows}
    UNION ALL SELECT 'encounters', datasource, load_date FROM encounters
    UNION ALL SELECT 'transactions', datasource, load_date FROM billing_transactions
),
inserted (table_name, datasource, record_id, load_date) AS (
    SELECT 'providers', _source_system, src_provider_id, CAST(effective_from AS DATE) FROM ${silver_providers_scd2}
    UNION ALL SELECT 'patients', _source_system, src_patient_id, CAST(effective_from AS DATE)
    FROM ${silver_patients_scd2}
    UNION ALL SELECT 'encounters', datasource, encounterid, load_date FROM ${first_encounters}
    UNION ALL SELECT 'transactions', datasource, transactionid, load_date FROM ${first_transactions}
),
changes AS (
    SELECT table_name, datasource, load_date, count(*) AS opened, count(*) FILTER (load_date > first_date) AS closed
    FROM (SELECT *, min(load_date) OVER (PARTITION BY table_name, datasource, record_id) AS first_date FROM inserted)
    GROUP BY ALL
)
SELECT loads.*, coalesce(opened, 0) AS rows_inserted, coalesce(closed, 0) AS rows_expired
FROM (SELECT *, count(*) AS rows_read FROM delivered GROUP BY ALL) AS loads
LEFT JOIN changes USING (table_name, datasource, load_date)
