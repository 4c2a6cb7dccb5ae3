SELECT dept_id, _source_system, dept_name FROM ${silver_departments_reload} WHERE NOT _is_quarantined
