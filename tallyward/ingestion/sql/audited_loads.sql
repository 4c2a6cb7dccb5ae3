-- The distinct audit rows, each with its instant in UTC and its day in the hospitals' time zone.
SELECT DISTINCT * EXCLUDE (load_timestamp), make_timestamp(epoch_us(load_timestamp)) AS loaded_at,
    CAST(loaded_at + INTERVAL 7 HOUR AS DATE) AS load_day
FROM audit_log
