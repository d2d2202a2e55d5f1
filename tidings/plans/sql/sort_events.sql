SELECT
    row_number() OVER (ORDER BY eventday NULLS LAST, nummentions DESC NULLS LAST, eventid NULLS LAST) AS sort_position,
    eventday, nummentions, eventid
FROM world_events
