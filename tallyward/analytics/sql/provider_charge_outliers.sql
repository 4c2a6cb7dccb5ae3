WITH priced AS (
    SELECT *, median(amount) OVER (PARTITION BY procedurecode) AS usual_price
    FROM ${accepted_transactions} WHERE amount > 0
)
SELECT datasource, providerid, count(*) AS charge_count, sum(amount) AS total_billed,
    sum(usual_price) AS expected_billed, median(amount / usual_price) AS median_markup,
    charge_count >= 20 AND median_markup > 1.5 AS is_outlier
FROM priced
GROUP BY datasource, providerid
