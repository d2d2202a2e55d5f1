WITH runs AS (
    SELECT query_text, iteration, CASE WHEN isfinite(elapsed_secs) THEN elapsed_secs END AS seconds FROM query_runs
)
SELECT
    query_text,
    count(*) FILTER (iteration = 1) AS series_count,
    avg(seconds) FILTER (iteration = 1) AS first_secs,
    avg(seconds) FILTER (iteration != 1) AS later_secs,
    avg(seconds) / nullif(later_secs, 0) AS mean_inflation
FROM runs
GROUP BY query_text
