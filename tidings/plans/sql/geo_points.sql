SELECT
    eventid,
    CASE WHEN actor1geo_lat BETWEEN -90 AND 90 AND actor1geo_long BETWEEN -180 AND 180
        THEN {'lat': actor1geo_lat, 'lon': actor1geo_long} END AS actor1_point,
    CASE WHEN actor2geo_lat BETWEEN -90 AND 90 AND actor2geo_long BETWEEN -180 AND 180
        THEN {'lat': actor2geo_lat, 'lon': actor2geo_long} END AS actor2_point,
    CASE WHEN actiongeo_lat BETWEEN -90 AND 90 AND actiongeo_long BETWEEN -180 AND 180
        THEN {'lat': actiongeo_lat, 'lon': actiongeo_long} END AS action_point
FROM world_events
