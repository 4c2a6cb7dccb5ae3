WITH totals AS (
    SELECT datasource, deptid, CAST(year(service_date) AS INTEGER) AS service_year, procedurecode,
        count(*) AS transaction_count, round(sum(amount), 2) AS total_billed
    FROM ${accepted_transactions} GROUP BY ALL
)
SELECT datasource, deptid, service_year,
    CAST(row_number() OVER (PARTITION BY datasource, deptid, service_year ORDER BY total_billed DESC, procedurecode)
        AS INTEGER) AS billed_rank,
    procedurecode, transaction_count, total_billed, (
        SELECT procedure_code_descriptions FROM cpt_catalog
        WHERE cpt_codes = CAST(procedurecode AS VARCHAR) AND procedure_code_descriptions <> ''
        ORDER BY load_date DESC, procedure_code_descriptions DESC LIMIT 1
    ) AS procedure_description
FROM totals
QUALIFY billed_rank <= 5
