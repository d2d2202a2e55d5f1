WITH appearances AS (
    SELECT unnest([actor1code, actor2code]) AS actor_code, nullif(unnest([actor1name, actor2name]), '') AS name, $event_date AS event_date
    FROM world_events
)
SELECT
    actor_code,
    count(*) AS appearance_count,
    count(DISTINCT name) AS name_count,
    first(name ORDER BY uses DESC, name) AS usual_name,
    min(event_date) AS first_date,
    max(event_date) AS last_date
FROM (SELECT *, count(name) OVER (PARTITION BY actor_code, name) AS uses FROM appearances)
WHERE actor_code != ''
GROUP BY actor_code
