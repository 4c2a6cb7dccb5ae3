WITH providers_now AS (SELECT * FROM ${silver_providers_scd2} WHERE is_current),
patients_now AS (SELECT * FROM ${silver_patients_scd2} WHERE is_current),
checked (table_name, check_name, key) AS (
    SELECT 'departments', 'ONE_ROW_PER_KEY', dept_id FROM ${silver_departments_reload}
    UNION ALL SELECT 'cpt_codes', 'ONE_ROW_PER_KEY', cpt_codes FROM ${silver_cpt_merge}
    UNION ALL SELECT 'claims', 'ONE_ROW_PER_KEY', claim_id FROM ${silver_claims_merge}
    UNION ALL SELECT 'encounters', 'ONE_ROW_PER_KEY', encounter_id FROM ${silver_encounters_append}
    UNION ALL SELECT 'transactions', 'ONE_ROW_PER_KEY', transaction_id FROM ${silver_transactions_append}
    UNION ALL SELECT 'providers', 'GAPLESS_HISTORY', _source_system || src_provider_id FROM providers_now
    UNION ALL SELECT 'providers', 'ONE_CURRENT_VERSION', _source_system || provider_id FROM providers_now
    UNION ALL SELECT 'patients', 'GAPLESS_HISTORY', _source_system || src_patient_id FROM patients_now
    UNION ALL SELECT 'patients', 'ONE_CURRENT_VERSION', _source_system || patient_id FROM patients_now
)
SELECT table_name, check_name, count(key) AS keys_checked, count(key) FILTER (copies > 1) AS violations
FROM (
    SELECT unnest(['departments', 'cpt_codes', 'claims', 'encounters', 'transactions']), 'ONE_ROW_PER_KEY'
    UNION ALL SELECT unnest(['providers', 'patients']), 'GAPLESS_HISTORY'
    UNION ALL SELECT unnest(['providers', 'patients']), 'ONE_CURRENT_VERSION'
) AS checks (table_name, check_name)
LEFT JOIN (SELECT *, count(*) AS copies FROM checked GROUP BY ALL) USING (table_name, check_name)
GROUP BY ALL
