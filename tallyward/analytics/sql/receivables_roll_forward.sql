WITH known AS (
    SELECT * FROM billing_transactions
    QUALIFY row_number() OVER (PARTITION BY datasource, transactionid ORDER BY load_date DESC) = 1
        AND amount IS NOT NULL AND servicedate IS NOT NULL
),
postings (datasource, payorid, posted, charge, payment) AS (
    SELECT datasource, payorid, servicedate, amount, 0 FROM known
    UNION ALL
    SELECT datasource, payorid, coalesce(paiddate, servicedate), 0, paidamount FROM known WHERE paidamount IS NOT NULL
),
calendar (datasource, payorid, month) AS (
    SELECT datasource, payorid, unnest(generate_series(
        date_trunc('month', epoch_ms(min(posted))),
        greatest(epoch_ms(max(posted)), TIMESTAMP '2025-12-31'),
        INTERVAL 1 MONTH
    ))
    FROM postings GROUP BY datasource, payorid
),
monthly AS (
    SELECT datasource, payorid, month, round(sum(charge), 2) AS billed, round(sum(payment), 2) AS paid
    FROM (
        SELECT datasource, payorid, date_trunc('month', epoch_ms(posted)) AS month, charge, payment FROM postings
        UNION ALL
        SELECT *, 0, 0 FROM calendar
    )
    GROUP BY ALL
)
SELECT datasource, payorid, strftime(month, '%Y-%m') AS report_month,
    round(sum(billed - paid) OVER so_far - (billed - paid), 2) AS opening_balance, billed, paid,
    round(sum(billed - paid) OVER so_far, 2) AS closing_balance,
    closing_balance * 91
        / nullif(greatest(round(sum(billed) OVER (so_far RANGE INTERVAL 2 MONTH PRECEDING), 2), 0), 0)
            AS days_outstanding
FROM monthly
WINDOW so_far AS (PARTITION BY datasource, payorid ORDER BY month)
