-- The registry fields of every successful answer.
WITH parsed AS (
    SELECT DISTINCT npi, lookup_date, make_timestamp(epoch_us(fetched_at)) AS fetched,
        CASE WHEN json_valid(response_body) THEN response_body END AS body
    FROM npi_responses WHERE http_status = 200
),
results AS (
    SELECT *, body -> '$.results[0].basic' AS basic, body ->> '$.results[0].enumeration_type' AS enumeration_type,
        enumeration_type = 'NPI-1' AS is_person
    FROM parsed
    WHERE TRY_CAST(body ->> '$.result_count' AS DOUBLE) > 0 AND json_type(body, '$.results[0]') = 'OBJECT'
)
SELECT npi, lookup_date,
    basic ->> if(is_person, 'first_name', 'authorized_official_first_name') AS npi_first_name,
    basic ->> if(is_person, 'last_name', 'authorized_official_last_name') AS npi_last_name,
    if(is_person, NULL, basic ->> 'organization_name') AS npi_organization_name,
    if(is_person, body ->> '$.results[0].taxonomies[0].desc', basic ->> 'authorized_official_title_or_position')
        AS npi_position,
    basic ->> 'last_updated' AS npi_last_updated, enumeration_type,
    strftime(fetched, '%Y-%m-%d %H:%M:%S') AS refreshed_at
FROM results
