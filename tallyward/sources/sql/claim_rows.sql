-- All claim rows with empty text as null, their hospital, and each date and amount typed where it is well formed.
SELECT *,
    CASE WHEN regexp_full_match(COLUMNS('^(service|claim|insert|modified)date$'), '\d{4}-\d\d-\d\d')
        AND NOT starts_with(COLUMNS('^(service|claim|insert|modified)date$'), '0000')
        THEN TRY_CAST(COLUMNS('^(service|claim|insert|modified)date$') AS DATE) END AS "\1_date",
    CASE WHEN regexp_full_match(COLUMNS('^(.+amount|deductible|coinsurance|copay)$'), '-?\d+(\.\d+)?')
        THEN TRY_CAST(COLUMNS('^(.+amount|deductible|coinsurance|copay)$') AS DOUBLE) END AS "\1_value"
FROM (
    SELECT nullif(COLUMNS(* EXCLUDE (file_name, load_date)), '') AS "\0", file_name, load_date,
        CASE WHEN contains(file_name, 'hospital1') THEN 'hospital_a' ELSE 'hospital_b' END AS datasource
    FROM claims
)
