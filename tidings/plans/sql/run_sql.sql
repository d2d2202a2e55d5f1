SELECT
    actor_country,
    country_name,
    count(*) AS event_count,
    count(DISTINCT actor1code) FILTER (actor1code != '') AS opponent_count,
    min($tone) AS min_tone
FROM world_events JOIN country_codes ON actor2countrycode = actor_country
WHERE eventyear >= 2006 AND quadclass IN (3, 4)
GROUP BY actor_country, country_name
HAVING count(*) >= 2
