SELECT eventyear, eventrootcode, count(*) AS event_count, sum(nummentions)::BIGINT AS mention_sum, avg($tone) AS mean_tone
FROM world_events
GROUP BY eventyear, eventrootcode
