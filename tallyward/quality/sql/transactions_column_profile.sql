WITH cells AS (
    SELECT * FROM (
        SELECT CAST(COLUMNS(* EXCLUDE (load_date)) AS VARCHAR)
        FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount, if(paidamount = 0, 0, paidamount) AS paidamount)
            FROM billing_transactions)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (datasource))))
)
SELECT datasource, column_name, CAST(sum(copies) AS BIGINT) AS row_count,
    max(if(value IS NULL, copies, 0)) AS null_count, count(value) AS distinct_count,
    max(if(value IS NULL, 0, copies)) AS top_value_count
FROM (SELECT *, count(*) AS copies FROM cells GROUP BY ALL)
GROUP BY ALL
