WITH chosen AS (SELECT * FROM event_lines WHERE left(file_name, 4) IN (SELECT range::VARCHAR FROM range(1979, 2006)))
SELECT $flat_columns FROM (SELECT *, $fields FROM chosen)
