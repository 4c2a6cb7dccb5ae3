SELECT provider_id, _source_system, first_name AS provider_first_name, last_name AS provider_last_name, specialization
FROM ${silver_providers_scd2}
WHERE is_current AND NOT _is_quarantined
QUALIFY row_number() OVER (PARTITION BY provider_id, _source_system ORDER BY src_provider_id) = 1
