WITH requested AS (
    SELECT DISTINCT eventid AS requested_id
    FROM (SELECT eventid FROM event_updates ORDER BY update_id DESC LIMIT 50)
    WHERE eventid IS NOT NULL
)
SELECT requested_id, eventid IS NOT NULL AS is_found, world_events.*
FROM requested LEFT JOIN world_events ON eventid = requested_id
