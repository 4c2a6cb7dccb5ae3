WITH facts AS (SELECT *, date_trunc('month', service_date) AS month FROM ${accepted_transactions}),
spans AS (SELECT datasource, deptid, min(month) AS opening, max(month) AS closing FROM facts GROUP BY ALL),
months AS (SELECT datasource, deptid, unnest(generate_series(opening, closing, INTERVAL 1 MONTH)) AS month FROM spans),
revenues AS (
    SELECT datasource, deptid, month, round(coalesce(sum(paidamount), 0), 2) AS revenue
    FROM months LEFT JOIN facts USING (datasource, deptid, month) GROUP BY ALL
)
SELECT datasource, deptid, strftime(month, '%Y-%m') AS report_month, revenue,
    lag(revenue) OVER timeline AS previous_revenue, lag(revenue, 12) OVER timeline AS last_year_revenue,
    revenue / nullif(previous_revenue, 0) - 1 AS growth,
    sum(revenue) OVER (PARTITION BY datasource, deptid, year(month) ORDER BY month) AS year_to_date
FROM revenues
WINDOW timeline AS (PARTITION BY datasource, deptid ORDER BY month)
