SELECT
    file_name,
    ends_with(file_name, '.gz') AS is_gzip,
    count(*) AS line_count,
    sum(strlen(line))::BIGINT AS byte_count,
    count(*) / avg(count(*)) OVER () AS skew_ratio
FROM event_lines
GROUP BY file_name
