WITH stages AS (SELECT * FROM (VALUES (1, 1), (2, 1), (3, 2), (4, 1), (5, 2)) AS stages(stage_number, version_number)),
versions AS (
    SELECT 1 AS version_number, eventyear, nummentions FROM world_events
    UNION ALL
    SELECT 2, eventyear, nummentions FROM (SELECT $flat_columns FROM (SELECT $fields FROM daily_lines))
)
SELECT stage_number, eventyear, version_number, count(*) AS event_count, sum(nummentions)::BIGINT AS mention_sum
FROM stages JOIN versions USING (version_number)
GROUP BY ALL
