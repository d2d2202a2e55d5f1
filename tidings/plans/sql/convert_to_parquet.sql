WITH events AS (SELECT $flat_columns FROM (SELECT *, $fields FROM event_lines))
SELECT
    eventyear,
    count(*) AS event_count,
    count(*) FILTER (actor1code = '') AS empty_actor1,
    count(*) FILTER (actor1code IS NULL) AS null_actor1,
    sum(nummentions)::BIGINT AS mention_sum,
    avg($tone) AS mean_tone
FROM events
GROUP BY eventyear
