WITH keyed AS (
    SELECT DISTINCT *, if(datasource = 'hospital_a', 'HA-', 'HB-') || deptid AS dept_id FROM providers
),
hashed AS (
    SELECT *, sha256(concat(dept_id, '|', npi, '|', firstname, '|', lastname, '|', specialization)) AS _row_hash
    FROM keyed
),
opening AS (
    SELECT *, CAST(load_date AS TIMESTAMP) AS effective_from FROM hashed
    QUALIFY _row_hash IS DISTINCT FROM lag(_row_hash) OVER (PARTITION BY datasource, providerid ORDER BY load_date)
)
SELECT sha256(concat(datasource, '|', epoch_us(effective_from), '|', providerid)) AS provider_sk,
    if(datasource = 'hospital_a', replace(providerid, 'H1', 'HA'), replace(providerid, 'H2', 'HB')) AS provider_id,
    providerid AS src_provider_id, dept_id, CAST(npi AS VARCHAR) AS npi, firstname AS first_name,
    lastname AS last_name, specialization, datasource AS _source_system, _row_hash,
    (deptid || npi || firstname || lastname || specialization) IS NULL AS _is_quarantined,
    lead(effective_from) OVER versions IS NULL AS is_current,
    effective_from, lead(effective_from) OVER versions AS effective_to
FROM opening
WINDOW versions AS (PARTITION BY datasource, providerid ORDER BY load_date)
