WITH latest AS (
    SELECT *, load_date = max(load_date) OVER (PARTITION BY datasource) AS is_active FROM providers
    QUALIFY row_number() OVER (PARTITION BY datasource, providerid ORDER BY load_date DESC) = 1
),
last_good AS (
    SELECT * FROM ${found_entries} WHERE npi <> 0 QUALIFY lookup_date = max(lookup_date) OVER (PARTITION BY npi)
)
SELECT datasource, providerid, firstname, lastname, specialization, deptid, npi, is_active,
    lookup_date AS registry_date, npi_first_name, npi_last_name, npi_organization_name, npi_position, npi_last_updated,
    coalesce(lookup_date <> (SELECT max(lookup_date) FROM npi_responses), true) AS is_stale
FROM latest LEFT JOIN last_good USING (npi)
