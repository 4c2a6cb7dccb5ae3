WITH figures AS (
    SELECT provider_id, provider_first_name, provider_last_name, specialization, report_month, _source_system,
        count(DISTINCT encounter_id) AS total_encounters, sum(amount) AS total_billed_amount,
        count(DISTINCT known_claim) AS total_claims,
        count(DISTINCT known_claim) FILTER (claim_status = 'Approved') AS successful_claims
    FROM ${sound_transactions} LEFT JOIN ${provider_names} USING (provider_id, _source_system)
    GROUP BY ALL
)
SELECT *, successful_claims / nullif(total_claims, 0) * 100 AS claim_success_rate FROM figures
