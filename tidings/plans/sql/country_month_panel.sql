WITH dated AS (
    SELECT *, actiongeo_countrycode AS country, $event_date AS event_date
    FROM world_events
    WHERE country != '' AND event_date IS NOT NULL
),
months AS (
    SELECT
        country,
        unnest(generate_series(date_trunc('month', min(event_date)), max(event_date), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
    GROUP BY country
)
SELECT
    months.country,
    month_start,
    count(event_date) AS event_count,
    count(*) FILTER (quadclass IN (1, 2)) AS cooperation_count,
    count(*) FILTER (quadclass IN (3, 4)) AS conflict_count,
    avg($tone) AS mean_tone,
    sum(goldsteinscale * nummentions) FILTER (isfinite(goldsteinscale) AND nummentions > 0)
        / sum(nummentions) FILTER (isfinite(goldsteinscale) AND nummentions > 0) AS weighted_impact
FROM months LEFT JOIN dated ON months.country = dated.country AND month_start = date_trunc('month', event_date)
GROUP BY months.country, month_start
