WITH mismatched AS (
    SELECT _source_system AS datasource, providerid, internal_npi AS npi, internal_firstname AS firstname,
        internal_lastname AS lastname, npi_first_name, npi_last_name,
        [regexp_replace(strip_accents(upper(name)), '\PL', '', 'g')
            FOR name IN [internal_firstname, npi_first_name, internal_lastname, npi_last_name]] AS bare
    FROM ${npi_provider_validation} WHERE NOT name_match
)
SELECT * EXCLUDE (bare),
    CASE WHEN bare[1] <> bare[2] AND bare[3] <> bare[4] THEN 'BOTH_NAMES' WHEN bare[1] <> bare[2] THEN 'FIRST_NAME'
        WHEN bare[3] <> bare[4] THEN 'LAST_NAME' ELSE 'FORMAT_ONLY' END AS mismatch_kind
FROM mismatched
