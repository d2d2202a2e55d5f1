WITH unlisted AS (
    SELECT 'eventcode' AS column_name, events.eventcode AS code_value, eventid
    FROM world_events events ANTI JOIN event_codes book ON book.eventcode = events.eventcode
    UNION ALL
    SELECT 'actor1countrycode' AS column_name, events.actor1countrycode AS code_value, eventid
    FROM world_events events ANTI JOIN country_codes book ON book.actor_country = events.actor1countrycode
    UNION ALL
    SELECT 'actor2countrycode' AS column_name, events.actor2countrycode AS code_value, eventid
    FROM world_events events ANTI JOIN country_codes book ON book.actor_country = events.actor2countrycode
    UNION ALL
    SELECT 'actiongeo_countrycode' AS column_name, events.actiongeo_countrycode AS code_value, eventid
    FROM world_events events ANTI JOIN country_codes book ON book.geo_country = events.actiongeo_countrycode
)
SELECT column_name, code_value, count(*) AS event_count, min(eventid) AS first_eventid
FROM unlisted
WHERE code_value != ''
GROUP BY column_name, code_value
