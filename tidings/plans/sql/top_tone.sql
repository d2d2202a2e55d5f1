SELECT
    row_number() OVER (ORDER BY avgtone DESC, eventid, actor2code, actor2name, actor2countrycode)::INTEGER AS tone_rank,
    actor2code, actor2name, actor2countrycode, avgtone
FROM world_events
WHERE isfinite(avgtone)
QUALIFY tone_rank <= 10
