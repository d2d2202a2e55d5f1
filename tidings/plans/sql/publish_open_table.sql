WITH lines AS (SELECT file_name, $flat_columns FROM (SELECT *, $fields FROM event_lines)),
winners AS (
    SELECT * FROM event_updates
    WHERE eventid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY received_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT eventyear, nummentions FROM world_events ANTI JOIN winners USING (eventid)
    UNION ALL SELECT eventyear, nummentions FROM winners
),
stages AS (
    SELECT 1 AS stage_number, eventyear, nummentions FROM lines
    UNION ALL SELECT 2, eventyear, nummentions FROM world_events
    UNION ALL SELECT 3, * FROM merged
    UNION ALL SELECT 4, * FROM merged WHERE eventyear IS DISTINCT FROM 2005
    UNION ALL SELECT 4, eventyear, nummentions FROM lines WHERE eventyear = 2005 AND starts_with(file_name, '2005')
)
SELECT
    stage_number,
    eventyear,
    count(*) AS event_count,
    sum(nummentions)::BIGINT AS mention_sum,
    array_to_string(list_sort($archive_names), ',') AS column_names
FROM stages
GROUP BY stage_number, eventyear
