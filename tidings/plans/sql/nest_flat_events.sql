SELECT $nested_from_flat FROM world_events
