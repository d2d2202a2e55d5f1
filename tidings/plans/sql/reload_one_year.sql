WITH chosen AS (SELECT * FROM event_lines WHERE starts_with(file_name, '2005')),
reissued AS (SELECT $flat_columns FROM (SELECT *, $fields FROM chosen))
SELECT eventyear, count(*) AS event_count, sum(nummentions)::BIGINT AS mention_sum, avg($tone) AS mean_tone
FROM (
    SELECT * FROM world_events WHERE eventyear IS DISTINCT FROM 2005
    UNION ALL
    SELECT * FROM reissued WHERE eventyear = 2005
)
GROUP BY eventyear
