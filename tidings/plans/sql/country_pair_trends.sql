WITH yearly AS (
    SELECT
        actor1countrycode AS source_country,
        actor2countrycode AS target_country,
        eventyear,
        count(*) AS event_count,
        count(*) FILTER (quadclass IN (3, 4)) AS conflict_count,
        avg(goldsteinscale) FILTER (isfinite(goldsteinscale)) AS mean_impact
    FROM world_events
    WHERE eventyear IS NOT NULL AND actor1countrycode != '' AND actor2countrycode NOT IN ('', actor1countrycode)
    GROUP BY ALL
)
SELECT
    this.*,
    this.conflict_count - coalesce(earlier.conflict_count, 0) AS conflict_change,
    coalesce(back.conflict_count, 0) AS reverse_conflict_count
FROM yearly this
LEFT JOIN yearly earlier
    ON earlier.source_country = this.source_country AND earlier.target_country = this.target_country
    AND earlier.eventyear = this.eventyear - 1
LEFT JOIN yearly back
    ON back.source_country = this.target_country AND back.target_country = this.source_country
    AND back.eventyear = this.eventyear
