WITH dated AS (
    SELECT *, actiongeo_countrycode AS country, $event_date AS event_date
    FROM world_events
    WHERE country != '' AND event_date IS NOT NULL
),
monthly AS (
    SELECT country, date_trunc('month', event_date)::DATE AS month_start, count(*) AS conflict_count
    FROM dated WHERE quadclass IN (3, 4) GROUP BY ALL
),
past AS (
    SELECT this.*, coalesce(earlier.conflict_count, 0) AS past_count
    FROM (SELECT *, unnest(range(1, 13)) AS months_back FROM monthly) this
    LEFT JOIN monthly earlier ON earlier.country = this.country AND earlier.month_start = this.month_start - to_months(months_back::INTEGER)
)
SELECT
    country, month_start, conflict_count,
    avg(past_count) AS baseline_mean,
    stddev_samp(past_count) AS baseline_sd,
    CASE WHEN min(past_count) < max(past_count) THEN (conflict_count - baseline_mean) / baseline_sd END AS z_score
FROM past
GROUP BY country, month_start, conflict_count
HAVING conflict_count >= 3 AND 4 * conflict_count >= sum(past_count)
