SELECT provider_id, provider_first_name, provider_last_name,
    provider_first_name || ' ' || provider_last_name AS provider_full_name, specialization, dept_id, dept_name,
    _source_system, sum(amount) AS total_charge_amount
FROM ${sound_transactions}
LEFT JOIN ${provider_names} USING (provider_id, _source_system)
LEFT JOIN ${department_names} USING (dept_id, _source_system)
GROUP BY ALL
