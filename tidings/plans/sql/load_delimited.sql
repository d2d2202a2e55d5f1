SELECT line_id, $outlet_id AS outlet_id, fields[2] AS host, fields[3] AS country, $reach AS reach, fields[5] AS note
FROM (SELECT *, $fields FROM outlet_lines)
