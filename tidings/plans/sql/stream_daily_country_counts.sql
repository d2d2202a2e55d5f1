WITH events AS (SELECT line_id, arrived_at, $flat_columns FROM (SELECT *, $fields FROM daily_lines))
SELECT
    $event_date AS event_date,
    actiongeo_countrycode AS country,
    count(*) AS event_count,
    count(*) FILTER (quadclass IN (3, 4)) AS conflict_count,
    avg($tone) AS mean_tone
FROM events
WHERE event_date IS NOT NULL AND country != ''
GROUP BY ALL
