WITH in_force AS (
    SELECT *, CAST(procedurecode AS VARCHAR) AS cpt_codes,
        (SELECT max(cpt_catalog.load_date) FROM cpt_catalog WHERE cpt_catalog.load_date <= service_date) AS released
    FROM ${accepted_transactions}
),
listed AS (
    SELECT cpt_codes, load_date AS released, count(*) FILTER (code_status = 'Retired') AS retirements
    FROM cpt_catalog GROUP BY ALL
)
SELECT datasource, procedurecode, if(retirements > 0, 'RETIRED', 'NOT_LISTED') AS problem,
    count(*) AS transaction_count, sum(amount) AS total_billed,
    min(service_date) AS first_service_date, max(service_date) AS last_service_date
FROM in_force LEFT JOIN listed USING (cpt_codes, released)
WHERE retirements IS DISTINCT FROM 0
GROUP BY ALL
