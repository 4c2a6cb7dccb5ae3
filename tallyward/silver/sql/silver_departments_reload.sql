SELECT DISTINCT if(datasource = 'hospital_a', 'HA-', 'HB-') || deptid AS dept_id, deptid AS src_dept_id,
    name AS dept_name, datasource AS _source_system, CAST(load_date AS TIMESTAMP) AS _silver_updated_at,
    deptid IS NULL OR name IS NULL AS _is_quarantined
FROM departments
QUALIFY load_date = max(load_date) OVER (PARTITION BY datasource)
