WITH mart_rows (mart, _source_system, report_month, billed, paid) AS (
    SELECT 'gold_provider_department_charge', _source_system, 'all', total_charge_amount, NULL
    FROM ${gold_provider_department_charge}
    UNION ALL
    SELECT 'gold_patient_history', _source_system, strftime(service_date, '%Y-%m'), transaction_amount, paid_amount
    FROM ${gold_patient_history}
    UNION ALL
    SELECT 'gold_provider_performance', _source_system, report_month, total_billed_amount, NULL
    FROM ${gold_provider_performance}
    UNION ALL
    SELECT 'gold_department_analytics', _source_system, report_month, NULL, total_revenue
    FROM ${gold_department_analytics}
    UNION ALL
    SELECT 'gold_financial_metrics', _source_system, report_month, total_billed, total_revenue
    FROM ${gold_financial_metrics}
),
marts AS (
    SELECT mart, _source_system, report_month,
        count(*) AS mart_rows, round(sum(billed), 2) AS mart_billed, round(sum(paid), 2) AS mart_paid
    FROM mart_rows GROUP BY ALL
),
silver AS (
    SELECT _source_system, period AS report_month,
        count(*) AS silver_rows, round(sum(amount), 2) AS silver_billed, round(sum(paid_amount), 2) AS silver_paid
    FROM (SELECT *, unnest([report_month, 'all']) AS period FROM ${sound_transactions})
    GROUP BY _source_system, period
)
SELECT marts.*, silver_rows, silver_billed, silver_paid FROM marts LEFT JOIN silver USING (_source_system, report_month)
