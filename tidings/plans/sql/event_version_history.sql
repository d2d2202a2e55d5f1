WITH openers AS (
    SELECT * FROM event_updates
    WHERE eventid IS NOT NULL
    WINDOW in_order AS (PARTITION BY eventid ORDER BY received_at, update_id)
    QUALIFY row_number() OVER in_order = 1
        OR nummentions IS DISTINCT FROM lag(nummentions) OVER in_order
        OR numsources IS DISTINCT FROM lag(numsources) OVER in_order
        OR numarticles IS DISTINCT FROM lag(numarticles) OVER in_order
        OR avgtone IS DISTINCT FROM lag(avgtone) OVER in_order
)
SELECT
    eventid,
    (row_number() OVER in_order)::INTEGER AS version_number,
    update_id, nummentions, numsources, numarticles, avgtone,
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to
FROM openers
WINDOW in_order AS (PARTITION BY eventid ORDER BY received_at, update_id)
