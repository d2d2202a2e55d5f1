SELECT
    eventyear,
    count(*) AS pair_count,
    CASE WHEN count(DISTINCT goldsteinscale) > 1 AND count(DISTINCT avgtone) > 1 THEN corr(avgtone, goldsteinscale) END AS correlation,
    CASE WHEN count(DISTINCT goldsteinscale) > 1 THEN regr_slope(avgtone, goldsteinscale) END AS slope,
    CASE WHEN count(DISTINCT goldsteinscale) > 1 THEN regr_intercept(avgtone, goldsteinscale) END AS intercept
FROM world_events
WHERE isfinite(goldsteinscale) AND isfinite(avgtone)
GROUP BY eventyear
