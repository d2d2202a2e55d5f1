-- The extra row is no line. It only makes every field appear, even if the table is empty.
WITH lines AS (SELECT $fields, true AS is_line FROM event_lines UNION ALL SELECT NULL, false)
SELECT
    field_name,
    count(*) FILTER (is_line AND flat IS NULL) AS flat_nulls,
    count(*) FILTER (flat != 0 AND nested = 0) AS lost_values,
    avg(flat) FILTER (isfinite(flat)) AS flat_mean,
    avg(nested) FILTER (is_line AND isfinite(nested)) AS nested_mean
FROM (SELECT is_line, unnest([$number_fields], recursive := true) FROM lines)
GROUP BY field_name
