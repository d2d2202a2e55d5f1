WITH events AS (SELECT file_name, $flat_columns FROM (SELECT *, $fields FROM daily_lines))
SELECT
    file_name,
    CASE WHEN file_name < '20140215' THEN 1 ELSE 2 END AS run_number,
    count(*) AS event_count,
    sum(nummentions)::BIGINT AS mention_sum
FROM events
GROUP BY file_name
