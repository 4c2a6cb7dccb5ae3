WITH states AS (
    SELECT DISTINCT datasource, claimid, modified_date, claimstatus FROM ${claim_rows}
    WHERE claimid IS NOT NULL AND modified_date IS NOT NULL AND claimstatus IS NOT NULL
),
stays AS (
    SELECT * FROM states
    QUALIFY claimstatus IS DISTINCT FROM
        lag(claimstatus) OVER (PARTITION BY datasource, claimid ORDER BY modified_date, claimstatus)
),
moves AS (
    SELECT *, lead(claimstatus) OVER timeline AS to_status, lead(modified_date) OVER timeline - modified_date AS days
    FROM stays WINDOW timeline AS (PARTITION BY datasource, claimid ORDER BY modified_date, claimstatus)
)
SELECT datasource, claimstatus AS from_status, to_status, count(*) AS transition_count,
    count(DISTINCT claimid) AS claim_count, avg(days) AS avg_days, CAST(max(days) AS INTEGER) AS max_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
