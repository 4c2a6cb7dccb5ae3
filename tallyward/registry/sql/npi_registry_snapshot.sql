SELECT CAST(npi AS VARCHAR) AS npi_id, lookup_date IS NOT NULL AS npi_found, entries.* EXCLUDE (npi, lookup_date)
FROM (SELECT DISTINCT npi FROM ${current_providers} WHERE npi <> 0)
LEFT JOIN (
    SELECT * FROM ${found_entries} WHERE lookup_date = (SELECT max(lookup_date) FROM npi_responses)
) AS entries USING (npi)
