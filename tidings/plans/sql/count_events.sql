SELECT count(*) AS event_count FROM world_events
