WITH arrivals AS (
    SELECT 0 AS batch, quadclass, nummentions FROM world_events
    UNION ALL
    SELECT CASE WHEN file_name < '20140201' THEN 1 WHEN file_name < '20140301' THEN 2 ELSE 3 END, quadclass, nummentions
    FROM (SELECT file_name, $flat_columns FROM (SELECT *, $fields FROM daily_lines))
)
SELECT
    stage_number::INTEGER AS stage_number,
    table_name,
    quadclass,
    count(*) AS event_count,
    sum(nummentions)::BIGINT AS mention_sum,
    true AS is_cached
FROM range(4) AS stages(stage_number), (VALUES ('event_table'), ('base_table')) AS names(table_name), arrivals
WHERE batch <= CASE table_name WHEN 'event_table' THEN stage_number ELSE 0 END
GROUP BY ALL
