SELECT line_id, $flat_columns FROM (SELECT *, $fields FROM event_lines)
