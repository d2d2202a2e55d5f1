WITH hostile AS (
    SELECT DISTINCT actor1countrycode AS source_country, actor2countrycode AS target_country, $event_date AS event_date
    FROM world_events
    WHERE quadclass IN (3, 4) AND source_country != '' AND target_country NOT IN ('', source_country) AND event_date IS NOT NULL
),
delays AS (
    SELECT act.*, min(answer.event_date - act.event_date) AS delay
    FROM hostile act
    LEFT JOIN hostile answer
        ON answer.source_country = act.target_country AND answer.target_country = act.source_country
        AND answer.event_date - act.event_date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT source_country, target_country, count(*) AS hostile_days, count(delay) AS answered_days, avg(delay) AS mean_delay_days
FROM delays
GROUP BY source_country, target_country
