WITH events AS (
    SELECT line_id, file_name, coalesce(len(fields), 0)::INTEGER AS field_count, [$number_fields] AS numbers, $flat_columns
    FROM (SELECT *, $fields FROM event_lines)
)
SELECT
    line_id, file_name, field_count,
    CASE
        WHEN field_count = 0 THEN 'blank'
        WHEN field_count NOT IN (57, 58) THEN 'wrong_width'
        WHEN len([n FOR n IN numbers IF n.text != '' AND NOT coalesce(isfinite(n.flat), false)]) > 0 THEN 'bad_number'
        WHEN eventid IS NULL THEN 'no_id'
        WHEN $event_date IS NULL THEN 'bad_date'
        ELSE 'ok'
    END AS verdict
FROM events
