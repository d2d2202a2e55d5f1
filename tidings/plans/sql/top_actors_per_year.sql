SELECT
    eventyear,
    (row_number() OVER (PARTITION BY eventyear ORDER BY count(*) DESC, actor_code))::INTEGER AS actor_rank,
    actor_code,
    count(*) AS event_count,
    count(*) FILTER (actor1code = actor_code) AS as_actor1,
    count(*) FILTER (actor2code = actor_code) AS as_actor2
FROM (SELECT *, unnest(list_distinct([actor1code, actor2code])) AS actor_code FROM world_events)
WHERE eventyear IS NOT NULL AND actor_code != ''
GROUP BY eventyear, actor_code
QUALIFY actor_rank <= 10
