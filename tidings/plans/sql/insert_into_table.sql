SELECT eventyear, count(*) FILTER (batch = 1) AS rows_before, count(*) AS rows_after
FROM (SELECT eventyear, 1 AS batch FROM world_events UNION ALL SELECT eventyear, 2 FROM event_updates)
GROUP BY eventyear
