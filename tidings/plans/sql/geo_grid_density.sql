SELECT
    eventyear,
    CASE WHEN actiongeo_lat = 90 THEN 89 ELSE floor(actiongeo_lat) END::INTEGER AS cell_lat,
    CASE WHEN actiongeo_long = 180 THEN -180 ELSE floor(actiongeo_long) END::INTEGER AS cell_lon,
    count(*) AS event_count,
    count(*) FILTER (quadclass IN (3, 4)) AS conflict_count,
    avg($tone) AS mean_tone
FROM world_events
WHERE actiongeo_lat BETWEEN -90 AND 90 AND actiongeo_long BETWEEN -180 AND 180
GROUP BY ALL
