SELECT
    eventday, actor1code, actor2code, eventcode, actiongeo_fullname,
    count(*) AS report_count,
    count(DISTINCT eventid) AS id_count,
    min(eventid) AS first_eventid,
    max(nummentions) AS max_mentions,
    avg($tone) AS mean_tone
FROM world_events
WHERE eventday IS NOT NULL
GROUP BY ALL
