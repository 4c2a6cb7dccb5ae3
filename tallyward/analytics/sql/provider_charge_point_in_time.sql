SELECT fact.datasource, fact.providerid, specialization, provider.deptid AS provider_deptid,
    count(*) AS transaction_count, sum(amount) AS total_charge_amount
FROM ${accepted_transactions} AS fact
ASOF LEFT JOIN (SELECT DISTINCT * FROM providers) AS provider
    ON provider.datasource = fact.datasource
    AND provider.providerid = if(fact.datasource = 'hospital_a', 'H1-', 'H2-') || fact.providerid
    AND fact.service_date >= provider.load_date
GROUP BY ALL
