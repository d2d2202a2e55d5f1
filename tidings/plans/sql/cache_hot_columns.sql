SELECT eventyear, actor2countrycode, count(*) AS event_count, sum(nummentions)::BIGINT AS mention_sum, max($tone) AS max_tone
FROM world_events
GROUP BY eventyear, actor2countrycode
