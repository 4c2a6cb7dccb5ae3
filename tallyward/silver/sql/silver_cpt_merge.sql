WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM ${cpt_rows})
    QUALIFY cpt_codes IS NULL OR count(*) OVER (PARTITION BY cpt_codes, load_date) = 1
)
SELECT procedure_code_category, cpt_codes, procedure_code_descriptions, code_status,
    CAST(load_date AS TIMESTAMP) AS _silver_updated_at,
    procedure_code_category IS NULL OR cpt_codes IS NULL
        OR procedure_code_descriptions IS NULL OR code_status IS NULL AS _is_quarantined
FROM accepted
QUALIFY cpt_codes IS NULL OR load_date = max(load_date) OVER (PARTITION BY cpt_codes)
