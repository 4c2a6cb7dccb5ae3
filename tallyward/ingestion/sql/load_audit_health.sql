WITH days AS (
    SELECT data_source, tablename, load_day, count(*) AS run_count, CAST(sum(record_count) AS BIGINT) AS record_count
    FROM ${audited_loads} GROUP BY ALL
),
compared AS (
    SELECT *, CAST(load_day - lag(load_day) OVER history - 1 AS INTEGER) AS days_skipped,
        median(record_count) OVER (history ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS usual_count
    FROM days WINDOW history AS (PARTITION BY data_source, tablename ORDER BY load_day)
)
SELECT *, coalesce(record_count > 3 * usual_count OR record_count < usual_count / 3, false) AS is_unusual FROM compared
