WITH header AS (SELECT unnest($archive_names) AS column_name, generate_subscripts($archive_names, 1) AS number),
filled AS (
    SELECT number, field, NOT regexp_matches(field, '^0[0-9]') AS may_be_number
    FROM (SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS number FROM (SELECT $fields FROM event_lines))
    WHERE field != ''
),
counts AS (
    SELECT
        column_name,
        (number - 1)::INTEGER AS field_position,
        count(field) AS filled_count,
        count(*) FILTER (may_be_number AND ($as_integer) IS NOT NULL) AS integers,
        count(*) FILTER (may_be_number AND isfinite($as_decimal)) AS decimals
    FROM header LEFT JOIN filled USING (number)
    GROUP BY ALL
)
SELECT
    column_name,
    field_position,
    CASE
        WHEN filled_count = 0 THEN 'string'
        WHEN 100 * integers >= 95 * filled_count THEN 'bigint'
        WHEN 100 * decimals >= 95 * filled_count THEN 'double'
        ELSE 'string'
    END AS data_type,
    filled_count,
    CASE data_type WHEN 'bigint' THEN filled_count - integers WHEN 'double' THEN filled_count - decimals ELSE 0 END
        AS misfit_count
FROM counts
