SELECT * FROM world_events
UNION ALL BY NAME
SELECT * FROM event_updates
