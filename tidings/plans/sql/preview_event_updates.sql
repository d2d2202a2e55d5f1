WITH latest AS (
    FROM event_updates
    QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY received_at DESC, update_id DESC) = 1
),
changes AS (
    SELECT unnest([$field_changes], recursive := true)
    FROM world_events AS stored JOIN latest USING (eventid)
)
SELECT
    column_name,
    count(*) AS corrected_rows,
    count(*) FILTER (is_changed) AS changed_rows,
    count(*) FILTER (is_changed AND is_now_null) AS erased_rows
FROM changes
GROUP BY column_name
