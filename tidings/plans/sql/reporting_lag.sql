WITH events AS (SELECT $flat_columns FROM (SELECT *, $fields FROM daily_lines)),
lags AS (SELECT $added_date AS added_date, added_date - $event_date AS days FROM events)
SELECT
    added_date,
    count(*) AS line_count,
    count(*) FILTER (days IS NULL) AS undated_count,
    count(*) FILTER (days > 0) AS late_count,
    count(*) FILTER (days < 0) AS future_count,
    avg(days) AS mean_lag_days,
    max(days)::INTEGER AS max_lag_days
FROM lags
WHERE added_date IS NOT NULL
GROUP BY added_date
