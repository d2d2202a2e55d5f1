SELECT
    actiongeo_countrycode AS country,
    tone_side,
    (row_number() OVER (PARTITION BY actiongeo_countrycode, tone_side ORDER BY avgtone * direction, eventid, actor2name))::INTEGER AS tone_rank,
    eventid, actor2name, avgtone
FROM (SELECT *, unnest(['high', 'low']) AS tone_side, unnest([-1, 1]) AS direction FROM world_events)
WHERE actiongeo_countrycode != '' AND isfinite(avgtone)
QUALIFY tone_rank <= 3
