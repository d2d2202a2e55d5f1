WITH events AS (SELECT line_id, arrived_at, $flat_columns FROM (SELECT *, $fields FROM daily_lines)),
reports AS (
    SELECT
        actor1countrycode AS source_country, actor2countrycode AS target_country, arrived_at, nummentions,
        epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (PARTITION BY actor1countrycode, actor2countrycode ORDER BY arrived_at)) AS gap
    FROM events
    WHERE quadclass = 4 AND actor1countrycode != '' AND actor2countrycode != ''
),
placed AS (
    SELECT *, count(*) FILTER (gap > 21600000000) OVER (PARTITION BY source_country, target_country ORDER BY arrived_at) AS burst
    FROM reports
)
SELECT
    source_country, target_country,
    min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival,
    count(*) AS event_count,
    sum(nummentions)::BIGINT AS mention_sum
FROM placed
GROUP BY source_country, target_country, burst
