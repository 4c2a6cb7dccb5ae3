WITH listed AS (SELECT DISTINCT * FROM providers),
steps AS (
    SELECT datasource, load_date AS later, lag(load_date) OVER (PARTITION BY datasource ORDER BY load_date) AS earlier
    FROM (SELECT DISTINCT datasource, load_date FROM providers)
    QUALIFY earlier IS NOT NULL
),
was AS (SELECT * FROM steps JOIN listed USING (datasource) WHERE load_date = earlier),
became AS (SELECT * FROM steps JOIN listed USING (datasource) WHERE load_date = later)
SELECT datasource, providerid, later AS load_date, earlier AS previous_load_date,
    CASE WHEN was.load_date IS NULL THEN 'ADDED' WHEN became.load_date IS NULL THEN 'REMOVED'
        ELSE 'CHANGED' END AS change_type,
    list_filter([
        if(was.deptid IS DISTINCT FROM became.deptid, 'deptid', NULL),
        if(was.firstname IS DISTINCT FROM became.firstname, 'firstname', NULL),
        if(was.lastname IS DISTINCT FROM became.lastname, 'lastname', NULL),
        if(was.npi IS DISTINCT FROM became.npi, 'npi', NULL),
        if(was.specialization IS DISTINCT FROM became.specialization, 'specialization', NULL)
    ], lambda name: name IS NOT NULL AND was.load_date < became.load_date) AS changed_columns
FROM was FULL JOIN became USING (datasource, providerid, later, earlier)
WHERE change_type <> 'CHANGED' OR len(changed_columns) > 0
