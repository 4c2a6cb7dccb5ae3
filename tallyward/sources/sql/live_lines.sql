-- The lines of live landing files that aren't blank, with their JSON object if they are one.
WITH lines AS (
    SELECT *, split_part(file_path, '/', 2) AS datasource, split_part(file_path, '/', 3) AS tablename,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*[{]') THEN line_text END AS body
    FROM landing_lines
    WHERE regexp_full_match(file_path, 'landing/[^/]+/[^/]+/[^/]*\.json') AND trim(line_text, ' ') <> ''
)
SELECT *, body IS NULL OR list_contains([
    field.kind <> 'VARCHAR' AND json_type(body, field.name) <> 'NULL' AND CASE
        WHEN json_type(body, field.name) NOT IN ('BIGINT', 'UBIGINT', field.kind) THEN true
        WHEN field.kind = 'INTEGER' THEN TRY_CAST(body ->> field.name AS INTEGER) IS NULL
        WHEN field.kind = 'BIGINT' THEN TRY_CAST(body ->> field.name AS BIGINT) IS NULL
    END FOR field IN fields], true) AS is_bad
FROM lines JOIN ${declared_fields} USING (datasource, tablename)
