SELECT 'flat_table' AS table_name, true AS is_cached, count(*) AS row_count, 58 AS column_count, 1 AS refused_count
FROM world_events
UNION ALL
SELECT 'second_table', false, count(*), 60, 0
FROM event_updates
