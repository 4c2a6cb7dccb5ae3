WITH named AS (
    SELECT *, unnest(list_distinct(json_keys(body) || [field.name FOR field IN fields])) AS field_name
    FROM ${live_lines} WHERE body IS NOT NULL
),
typed AS (
    SELECT datasource, tablename, field_name,
        [if(field.kind = 'VARCHAR', 'string', 'number') FOR field IN fields IF field.name = field_name][1] AS declared,
        lower(list_reverse(json_type(body, '$.*'))[list_position(list_reverse(json_keys(body)), field_name)]) AS found,
        CASE WHEN found IN ('bigint', 'ubigint', 'double') THEN 'number' WHEN found = 'varchar' THEN 'string'
            ELSE coalesce(found, 'missing') END AS json_type
    FROM named
)
SELECT datasource, tablename, field_name, json_type, count(*) AS line_count,
    CASE WHEN declared IS NULL THEN 'UNDECLARED' WHEN json_type = 'missing' THEN 'MISSING'
        WHEN json_type NOT IN ('null', declared) THEN 'WRONG_TYPE' ELSE 'NONE' END AS drift
FROM typed
GROUP BY ALL
