SELECT deptid AS dept_id, name AS dept_name, datasource AS _source_system,
    CAST(load_date AS TIMESTAMP) AS _silver_updated_at
FROM departments
WHERE deptid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY datasource, deptid ORDER BY load_date DESC) = 1
