SELECT file_name, eventyear, count(*) AS event_count, min(eventday) AS first_day, max(eventday) AS last_day
FROM (SELECT file_name, $flat_columns FROM (SELECT *, $fields FROM event_lines))
WHERE regexp_full_match(file_name, '(?s)2006.*|198[0-4]\.csv.*|201.12\..*|(1997|2003)\.csv')
GROUP BY ALL
