WITH dated AS (
    SELECT *, actiongeo_countrycode AS country, $event_date AS event_date
    FROM world_events
    WHERE country != '' AND event_date IS NOT NULL
),
daily AS (SELECT country, event_date, count(*) AS event_count FROM dated GROUP BY ALL)
SELECT
    *,
    (sum(event_count) OVER (PARTITION BY country ORDER BY event_date RANGE INTERVAL 29 DAYS PRECEDING))::BIGINT AS window_count,
    (sum(event_count) OVER (ORDER BY event_date RANGE INTERVAL 29 DAYS PRECEDING))::BIGINT AS all_window_count,
    window_count / all_window_count AS attention_share
FROM daily
