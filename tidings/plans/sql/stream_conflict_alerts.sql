WITH events AS (SELECT line_id, arrived_at, $flat_columns FROM (SELECT *, $fields FROM daily_lines)),
daily AS (
    SELECT actor1countrycode AS country, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date, count(*) AS conflict_count
    FROM events
    WHERE quadclass IN (3, 4) AND country != ''
    GROUP BY ALL
)
SELECT
    country, arrival_date, country_name, conflict_count,
    (
        SELECT coalesce(sum(earlier.conflict_count), 0) FROM daily earlier
        WHERE earlier.country = this.country AND this.arrival_date - earlier.arrival_date BETWEEN 1 AND 7
    )::BIGINT AS prior_week_count
FROM daily this LEFT JOIN country_codes ON actor_country = country
WHERE conflict_count >= 2 AND 7 * conflict_count >= 2 * prior_week_count
