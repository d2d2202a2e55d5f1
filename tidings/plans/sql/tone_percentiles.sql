SELECT
    eventrootcode,
    count(*) AS tone_count,
    quantile_cont(avgtone, 0.05) AS p05,
    quantile_cont(avgtone, 0.25) AS p25,
    quantile_cont(avgtone, 0.50) AS p50,
    quantile_cont(avgtone, 0.75) AS p75,
    quantile_cont(avgtone, 0.95) AS p95
FROM world_events
WHERE isfinite(avgtone)
GROUP BY eventrootcode
