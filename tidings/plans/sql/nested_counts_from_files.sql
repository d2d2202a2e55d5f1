WITH events AS (
    SELECT $nested_columns
    FROM (SELECT $fields FROM event_lines WHERE regexp_matches(file_name, '^(1979|19[89][0-9]|200[0-9]|201[0-2])'))
)
SELECT
    actor2.countrycode AS target_country,
    count(*) AS event_count,
    sum(nummentions)::BIGINT AS mention_sum,
    count(*) FILTER (actiongeo.type = 0) AS unplaced_count
FROM events
GROUP BY ALL
