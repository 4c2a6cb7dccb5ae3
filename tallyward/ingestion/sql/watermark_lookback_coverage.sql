SELECT tablename, datasource, lookback_days,
    count(*) FILTER (modified_at IS NULL OR modified_at <= last_watermark - to_days(lookback_days)) AS missed_rows,
    count(*) AS delivered_rows, 1 - missed_rows / delivered_rows AS coverage
FROM (SELECT *, unnest([0, 1, 7, 30, 90, 365]) AS lookback_days FROM ${marked_deliveries})
GROUP BY tablename, datasource, lookback_days
