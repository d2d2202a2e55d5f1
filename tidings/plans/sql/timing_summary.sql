SELECT
    query_text,
    count(seconds) AS run_count,
    count(*) - count(seconds) AS failed_count,
    avg(seconds) AS avg_secs,
    max(seconds) AS max_secs,
    min(seconds) AS min_secs
FROM (SELECT query_text, CASE WHEN isfinite(elapsed_secs) THEN elapsed_secs END AS seconds FROM query_runs)
GROUP BY query_text
