WITH distances AS (
    SELECT
        eventrootcode,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(actiongeo_lat - actor1geo_lat) / 2), 2)
            + cos(radians(actor1geo_lat)) * cos(radians(actiongeo_lat)) * pow(sin(radians(actiongeo_long - actor1geo_long) / 2), 2)
        ))) AS km
    FROM world_events
    WHERE actor1geo_lat BETWEEN -90 AND 90 AND actor1geo_long BETWEEN -180 AND 180
        AND actiongeo_lat BETWEEN -90 AND 90 AND actiongeo_long BETWEEN -180 AND 180
)
SELECT eventrootcode, count(*) AS event_count, count(*) FILTER (km > 1000) AS far_count, avg(km) AS mean_km, max(km) AS max_km
FROM distances
GROUP BY eventrootcode
