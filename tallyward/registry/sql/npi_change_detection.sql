WITH days AS (SELECT lookup_date, rank() OVER (ORDER BY lookup_date DESC) AS recency FROM npi_responses GROUP BY 1),
numbers AS (
    SELECT DISTINCT lookup_date, recency, npi FROM days JOIN providers ON load_date <= lookup_date
    QUALIFY load_date = max(load_date) OVER (PARTITION BY lookup_date, datasource)
),
snapshots AS (
    SELECT recency, npi, entries.npi IS NOT NULL AS npi_found, npi_last_updated
    FROM numbers LEFT JOIN ${found_entries} AS entries USING (npi, lookup_date)
    WHERE npi <> 0
)
SELECT CAST(later.npi AS VARCHAR) AS npi_id, later.npi_found, later.npi_last_updated,
    CASE WHEN earlier.npi IS NULL THEN 'NEW' WHEN later.npi_last_updated <> earlier.npi_last_updated THEN 'UPDATED'
        ELSE 'UNCHANGED' END AS change_type
FROM snapshots AS later LEFT JOIN snapshots AS earlier ON earlier.npi = later.npi AND earlier.recency = 2
WHERE later.recency = 1
