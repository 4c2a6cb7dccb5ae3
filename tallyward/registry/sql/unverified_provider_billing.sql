SELECT datasource, report_month, coalesce(validation_status, 'UNKNOWN_PROVIDER') AS validation_status,
    count(DISTINCT fact.providerid) AS provider_count, count(*) AS transaction_count, sum(amount) AS total_billed
FROM ${accepted_transactions} AS fact
LEFT JOIN ${npi_provider_validation} AS provider
    ON _source_system = datasource
        AND provider.providerid = if(datasource = 'hospital_a', 'H1-', 'H2-') || fact.providerid
GROUP BY ALL
