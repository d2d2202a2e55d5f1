SELECT row_number() OVER (ORDER BY file_name, line_id)::INTEGER AS row_position, $nested_columns
FROM (SELECT *, $fields FROM event_lines ORDER BY file_name, line_id LIMIT 3)
