SELECT line_id, $nested_columns FROM (SELECT *, $fields FROM event_lines)
