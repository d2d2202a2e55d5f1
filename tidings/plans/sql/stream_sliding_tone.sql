WITH events AS (SELECT line_id, arrived_at, $flat_columns FROM (SELECT *, $fields FROM daily_lines)),
placed AS (SELECT *, (floor(epoch(arrived_at) / 21600) - unnest([0, 1, 2, 3])) * 21600 AS start_second FROM events)
SELECT
    to_timestamp(start_second) AS window_start,
    to_timestamp(start_second + 86400) AS window_end,
    actiongeo_countrycode AS country,
    count(*) AS event_count,
    avg(avgtone) AS mean_tone,
    min(avgtone) AS min_tone
FROM placed
WHERE country != '' AND isfinite(avgtone)
GROUP BY start_second, country
