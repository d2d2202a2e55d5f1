WITH capitals AS MATERIALIZED (SELECT * FROM country_codes WHERE capital_lat BETWEEN -90 AND 90 AND capital_long BETWEEN -180 AND 180),
located AS MATERIALIZED (SELECT * FROM world_events WHERE actiongeo_lat BETWEEN -90 AND 90 AND actiongeo_long BETWEEN -180 AND 180),
distances AS (
    SELECT
        actor_country, quadclass,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(capital_lat - actiongeo_lat) / 2), 2)
            + cos(radians(actiongeo_lat)) * cos(radians(capital_lat)) * pow(sin(radians(capital_long - actiongeo_long) / 2), 2)
        ))) AS km
    FROM capitals JOIN located ON actiongeo_lat BETWEEN capital_lat - 1 AND capital_lat + 1
)
SELECT actor_country, count(km) AS event_count, count(*) FILTER (quadclass IN (3, 4)) AS conflict_count, avg(km) AS mean_km
FROM country_codes LEFT JOIN (SELECT * FROM distances WHERE km <= 100) USING (actor_country)
GROUP BY actor_country
