SELECT
    region_name,
    eventyear,
    count(*) FILTER (quadclass = 1) AS verbal_cooperation,
    count(*) FILTER (quadclass = 2) AS material_cooperation,
    count(*) FILTER (quadclass = 3) AS verbal_conflict,
    count(*) FILTER (quadclass = 4) AS material_conflict,
    count(*) FILTER (quadclass IS NULL OR quadclass NOT BETWEEN 1 AND 4) AS unclassified,
    (verbal_conflict + material_conflict) / nullif(count(*) - unclassified, 0) AS conflict_share
FROM world_events LEFT JOIN country_codes ON actor_country = actor1countrycode
GROUP BY region_name, eventyear
