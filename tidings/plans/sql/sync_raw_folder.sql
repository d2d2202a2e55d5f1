WITH runs AS (SELECT * FROM (VALUES (1), (2), (3), (4)) AS runs(run_number)),
events AS (SELECT file_name, arrived_at, $flat_columns FROM (SELECT *, $fields FROM daily_lines)),
files AS (
    SELECT run_number, file_name, count(*) AS line_count, sum(nummentions)::BIGINT AS mention_sum
    FROM runs, events
    WHERE CASE run_number
        WHEN 1 THEN epoch_us(arrived_at) < epoch_us(TIMESTAMP '2014-02-14 12:00:00')
        WHEN 2 THEN true
        ELSE file_name >= '20140108'
    END
    GROUP BY ALL
),
earlier AS (SELECT run_number + 1 AS run_number, file_name, line_count AS lines_before FROM files WHERE run_number < 4)
SELECT
    run_number,
    file_name,
    CASE
        WHEN lines_before IS NULL THEN 'added'
        WHEN line_count IS NULL THEN 'removed'
        WHEN line_count != lines_before THEN 'changed'
        ELSE 'same'
    END AS file_change,
    coalesce(line_count, 0) AS event_count,
    mention_sum
FROM files FULL JOIN earlier USING (run_number, file_name)
