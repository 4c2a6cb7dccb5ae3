WITH checked AS (
    SELECT *, [upper(trim(coalesce(part, ''), ' ')) FOR part IN [firstname, lastname]] AS person,
        [TRY_CAST(reverse('80840' || npi)[place] AS INTEGER) * (2 - place % 2) FOR place IN range(1, 16)] AS weighted
    FROM ${current_providers}
)
SELECT datasource, providerid, 'MISSING' AS rule_name, npi FROM checked WHERE coalesce(npi, 0) = 0
UNION ALL
SELECT datasource, providerid, 'BAD_LENGTH', npi
FROM checked WHERE npi <> 0 AND npi NOT BETWEEN 1000000000 AND 9999999999
UNION ALL
SELECT datasource, providerid, 'BAD_CHECK_DIGIT', npi FROM checked
WHERE npi BETWEEN 1000000000 AND 9999999999 AND list_sum([value // 10 + value % 10 FOR value IN weighted]) % 10 <> 0
UNION ALL
SELECT datasource, providerid, 'SHARED', npi FROM checked WHERE npi <> 0
QUALIFY count(DISTINCT person) OVER (PARTITION BY npi) > 1
