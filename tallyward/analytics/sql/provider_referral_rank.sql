WITH RECURSIVE visits AS (
    SELECT datasource, providerid,
        lag(providerid) OVER (PARTITION BY datasource, patientid ORDER BY encounter_date, encounterid) AS sender
    FROM ${accepted_encounters}
),
edges AS (
    SELECT datasource, sender, providerid, count(*) / sum(count(*)) OVER (PARTITION BY datasource, sender) AS share
    FROM visits WHERE sender <> providerid GROUP BY datasource, sender, providerid
),
nodes AS (
    SELECT datasource, providerid, count(*) FILTER (sender <> providerid) AS incoming_count,
        count(*) OVER (PARTITION BY datasource) AS size,
        (datasource, providerid) NOT IN (SELECT (datasource, sender) FROM edges) AS is_dead_end
    FROM visits GROUP BY datasource, providerid
),
iterations AS (
    SELECT *, 0 AS done, CAST(1 / size AS DOUBLE) AS score FROM nodes
    UNION ALL
    SELECT datasource, providerid, incoming_count, size, is_dead_end, done + 1, 0.15 / size + 0.85 * (
        coalesce(received, 0) + sum(if(is_dead_end, score, 0)) OVER (PARTITION BY datasource) / size
    )
    FROM iterations LEFT JOIN (
        SELECT edges.datasource, edges.providerid, sum(score * share) AS received
        FROM edges JOIN iterations ON iterations.datasource = edges.datasource AND iterations.providerid = sender
        GROUP BY ALL
    ) USING (datasource, providerid)
    WHERE done < 20
)
SELECT datasource, providerid, incoming_count, score FROM iterations WHERE done = 20
