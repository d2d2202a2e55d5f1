WITH versions AS (SELECT *, count(*) AS copies FROM world_events WHERE eventid IS NOT NULL GROUP BY ALL)
SELECT
    eventid,
    (sum(copies) OVER (PARTITION BY eventid))::BIGINT AS copy_count,
    count(*) OVER (PARTITION BY eventid) AS version_count,
    nummentions,
    $tone AS avgtone
FROM versions
QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY nummentions DESC NULLS LAST, $tone DESC NULLS LAST) = 1
