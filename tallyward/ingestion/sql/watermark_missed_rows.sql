WITH marked AS ${marked_deliveries}
SELECT *, EXISTS (
    SELECT 1 FROM marked AS later
    WHERE later.tablename = missed.tablename AND later.datasource = missed.datasource
        AND later.record_id = missed.record_id AND later.load_date > missed.load_date
        AND later.modified_at > later.last_watermark
) AS recovered
FROM marked AS missed
WHERE modified_at IS NULL OR modified_at <= last_watermark
