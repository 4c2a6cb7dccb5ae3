-- The declared fields of the ten landing folders: those of the matching table, without the two that describe a load.
WITH folders AS (
    SELECT datasource, tablename, 'h' || datasource[-1] || '_' || tablename AS bronze_table,
        CASE tablename WHEN 'patients' THEN 'patients_' || datasource[-1]
            WHEN 'transactions' THEN 'billing_transactions' ELSE tablename END AS raw_table
    FROM (VALUES ('hospital_a'), ('hospital_b')) AS hospitals (datasource),
        unnest(['departments', 'providers', 'patients', 'encounters', 'transactions']) AS sources (tablename)
),
described AS (
    SELECT 'departments' AS raw_table, 'deptid' AS id_field, * FROM (DESCRIBE departments)
    UNION ALL SELECT 'providers', 'providerid', * FROM (DESCRIBE providers)
    UNION ALL SELECT 'patients_a', 'patientid', * FROM (DESCRIBE patients_a)
    UNION ALL SELECT 'patients_b', 'id', * FROM (DESCRIBE patients_b)
    UNION ALL SELECT 'encounters', 'encounterid', * FROM (DESCRIBE encounters)
    UNION ALL SELECT 'billing_transactions', 'transactionid', * FROM (DESCRIBE billing_transactions)
)
SELECT datasource, tablename, bronze_table, id_field, list({name: column_name, kind: column_type}) AS fields
FROM folders JOIN described USING (raw_table)
WHERE column_name NOT IN ('datasource', 'load_date')
GROUP BY ALL
