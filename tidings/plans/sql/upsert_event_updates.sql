WITH winners AS (
    SELECT * FROM event_updates
    WHERE eventid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT *, 'kept' AS merge_action, NULL::BIGINT AS update_id
FROM world_events ANTI JOIN winners USING (eventid)
UNION ALL
SELECT
    * EXCLUDE (update_id, received_at),
    CASE WHEN eventid IN (SELECT eventid FROM world_events) THEN 'updated' ELSE 'inserted' END,
    update_id
FROM winners
