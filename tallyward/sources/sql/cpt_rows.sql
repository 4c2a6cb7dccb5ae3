SELECT nullif(procedure_code_category, '') AS procedure_code_category, nullif(cpt_codes, '') AS cpt_codes,
    nullif(procedure_code_descriptions, '') AS procedure_code_descriptions, nullif(code_status, '') AS code_status,
    load_date
FROM cpt_catalog
