WITH judged AS (
    SELECT datasource, transactionid, load_date, amount, list_sort([
        name FOR name IN json_keys(body)
        IF json_type(body, name) = 'NULL' AND name NOT IN ('paiddate', 'paidamount', 'insertdate', 'modifieddate')
    ]) AS failed_columns
    FROM (SELECT DISTINCT *, to_json(charge) AS body FROM billing_transactions AS charge)
)
SELECT *, min(load_date) FILTER (len(failed_columns) = 0) OVER deliveries AS repaired_on
FROM judged
WINDOW deliveries AS (PARTITION BY datasource, transactionid)
QUALIFY load_date = min(load_date) OVER deliveries AND len(failed_columns) > 0
