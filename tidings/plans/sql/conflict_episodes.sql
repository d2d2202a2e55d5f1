WITH dated AS (
    SELECT *, actiongeo_countrycode AS country, $event_date AS event_date
    FROM world_events
    WHERE country != '' AND event_date IS NOT NULL
),
days AS (
    SELECT country, event_date, count(*) AS events, event_date - lag(event_date) OVER (PARTITION BY country ORDER BY event_date) AS pause
    FROM dated WHERE quadclass = 4 GROUP BY country, event_date
),
placed AS (
    SELECT *, max(event_date) FILTER (pause IS NULL OR pause > 7) OVER (PARTITION BY country ORDER BY event_date) AS start_date
    FROM days
)
SELECT
    country, start_date,
    max(event_date) AS end_date,
    count(*) AS active_days,
    sum(events)::BIGINT AS event_count,
    first(event_date ORDER BY events DESC, event_date) AS peak_date
FROM placed
GROUP BY country, start_date
