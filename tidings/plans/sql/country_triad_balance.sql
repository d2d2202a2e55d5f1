WITH pairs AS (
    SELECT
        eventyear,
        least(actor1countrycode, actor2countrycode) AS low,
        greatest(actor1countrycode, actor2countrycode) AS high,
        count(*) FILTER (quadclass IN (1, 2)) - count(*) FILTER (quadclass IN (3, 4)) AS goodwill
    FROM world_events
    WHERE eventyear IS NOT NULL AND actor1countrycode != '' AND actor2countrycode NOT IN ('', actor1countrycode)
    GROUP BY ALL
),
related AS (SELECT *, (goodwill < 0)::INTEGER AS hostile FROM pairs WHERE goodwill != 0),
triangles AS (
    SELECT ab.eventyear, ab.hostile + bc.hostile + ac.hostile AS hostile_pairs, 1 AS found
    FROM related ab
    JOIN related bc ON bc.eventyear = ab.eventyear AND bc.low = ab.high
    JOIN related ac ON ac.eventyear = ab.eventyear AND ac.low = ab.low AND ac.high = bc.high
)
SELECT eventyear, hostile_pairs, count(found) AS triangle_count, hostile_pairs IN (0, 2) AS is_balanced
FROM (SELECT eventyear, unnest([0, 1, 2, 3]) AS hostile_pairs FROM (SELECT DISTINCT eventyear FROM pairs))
LEFT JOIN triangles USING (eventyear, hostile_pairs)
GROUP BY eventyear, hostile_pairs
