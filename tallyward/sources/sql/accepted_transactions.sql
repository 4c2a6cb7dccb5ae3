SELECT *, strftime(service_date, '%Y-%m') AS report_month FROM ${first_transactions} WHERE NOT quarantined
