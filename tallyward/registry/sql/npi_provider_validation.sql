SELECT providerid, datasource AS _source_system, firstname AS internal_firstname, lastname AS internal_lastname,
    specialization AS internal_specialization, deptid AS internal_deptid, npi AS internal_npi,
    coalesce(npi_found, false) AS npi_found, registry.* EXCLUDE (npi_id, npi_found),
    upper(firstname) = upper(npi_first_name) AND upper(lastname) = upper(npi_last_name) AS name_match,
    CASE name_match WHEN true THEN 'VALID' WHEN false THEN 'NAME_MISMATCH' ELSE 'NPI_NOT_FOUND' END AS validation_status
FROM ${current_providers} LEFT JOIN ${npi_registry_snapshot} AS registry ON npi_id = CAST(npi AS VARCHAR)
